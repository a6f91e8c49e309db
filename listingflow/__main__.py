"""Run a job from the command line: ``python -m listingflow JOB INPUT OUTPUT``."""

from listingflow.cli import main

if __name__ == "__main__":
    main()
