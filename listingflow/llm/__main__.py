"""Entry point for ``python -m listingflow.llm`` and ``spark-submit``."""

from listingflow.llm.cli import main

if __name__ == "__main__":
    main()
