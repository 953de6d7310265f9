"""A small hand-made set of offers and dimensions with the awkward cases of the basket build.

All keys and names are made up for the tests.
"""

import datetime as dt
import tempfile

DAY = dt.date(2024, 5, 14)
LOADED = dt.datetime(2024, 5, 14, 3, 0, tzinfo=dt.timezone.utc)
# Output root shared by all tests that publish the edge market's table (one location per name).
OUT = tempfile.mkdtemp(prefix="edge-out-", dir="/tmp")
RS_FILE = "RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514.csv"

# (promotion_header_id, customer key, material_number)
OFFERS = [
    ("P1", "c1", "101"),   # plain match
    ("P2", "c1", "101"),   # same article in a second promotion
    ("P1", "c1", "102"),   # quote in the name
    ("P1", "c2", "0101"),  # padded offer key never matches
    ("P1", "c2", "0"),     # all-zero key never matches
    ("P1", "c3", "103"),   # non-food item
    ("P1", "c4", "104"),   # NULL name
    ("P1", "c4", "105"),   # two hierarchy rows for one key
    ("P1", "c5", "106"),   # missing from articles
    ("P1", "c5", None),    # NULL key
    ("P1", None, "101"),   # NULL customer
    ("P1", "c'6", "107"),  # quote in the customer key, Greek name
]

HIERARCHY = [
    ("000", "S01"), ("000101", "S01"), ("000102", "S02"), ("000103", "S07"), ("000104", "S03"),
    ("000105", "S41"), ("0105", "S44"), ("000106", "S01"), ("000107", "S46"),
]

ARTICLES = [
    ("0000", "zero"), ("0101", "milk"), ("0102", "baker's yeast"), ("0103", "soap"), ("0104", None),
    ("0105", "čaj"), ("0107", "φέτα"),
]

FOOD = ["S01", "S02", "S03", "S04", "S05", "S06", "S08", "S09", "S10", "S11", "S12", "S13", "S14",
        "S15", "S16", "S17", "S41", "S44", "S45", "S46"]

EXPECTED_FOOD = {
    "c1": ["baker's yeast", "milk", "milk"],
    "c2": [],
    "c3": [],
    "c4": [None, "čaj", "čaj"],
    "c5": [],
    "c'6": ["φέτα"],
    None: [],
}
EXPECTED_ALL = dict(EXPECTED_FOOD, c3=["soap"])


def profiles_rows(food_filter=True):
    return [(
        "RS", "loyalty_card_hash", food_filter, "sr-Latn", "You are a helpful cook.",
        "Recipe from {items}, add {n_extra}.", 2, "recipes_rs_test",
    )]


def market_data(spark, food_filter=True, offers=OFFERS, loaded=LOADED):
    from offerchef.plans.daily import MarketData
    from offerchef.profiles import load_profiles

    o = spark.createDataFrame(
        [("RS", DAY, RS_FILE, loaded, p, c, None, m) for p, c, m in offers],
        "opco string, process_date date, source_file string, loaded_at timestamp, promotion_header_id string, "
        "loyalty_card_hash string, customer_public_hash string, material_number string",
    )
    h = spark.createDataFrame([("RS", a, d) for a, d in HIERARCHY], "opco string, article_number string, department string")
    a = spark.createDataFrame([("RS", n, t) for n, t in ARTICLES], "opco string, article_number string, article_ft string")
    f = spark.createDataFrame([("RS", d) for d in FOOD], "opco string, department string")
    prof = spark.createDataFrame(
        profiles_rows(food_filter),
        "opco string, customer_column string, food_filter boolean, language string, system_text string, "
        "user_template string, n_extra int, recipe_table string",
    )
    return MarketData(offers=o, hierarchy=h, articles=a, food_departments=f, profiles=load_profiles(prof))
