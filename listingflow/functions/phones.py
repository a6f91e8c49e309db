"""Extract phone models from listing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import contains_any, extract

# Model patterns for each brand, and the fallback label for unmatched titles.
IPHONE_MODEL_PATTERN = r"iphone ?(\p{Nd}+(?: ?(?:pro ?max|pro|plus))?)"
SAMSUNG_KEYWORDS = ("samsung", "galaxy")
SAMSUNG_MODEL_PATTERN = r"[sa]\p{Nd}+"
OTHER_MODEL = "Other"


def phone_model(title_clean: Column) -> Column:
    """Extract the model, such as ``iPhone 13 pro``, from a whitespace-normalised title.

    Returns null for a null title.
    """
    title = F.lower(title_clean)
    iphone = F.concat(F.lit("iPhone "), extract(title, IPHONE_MODEL_PATTERN, 1))
    samsung = F.concat(
        F.lit("Samsung "), F.upper(extract(title, SAMSUNG_MODEL_PATTERN))
    )
    return F.coalesce(
        iphone,
        F.when(contains_any(title, SAMSUNG_KEYWORDS), samsung),
        F.when(title.isNotNull(), OTHER_MODEL),
    )
