"""Rule tables and defaults of the site-selection model.

Every value here is a default that callers may override; nothing in the
operators is tied to one city. Order matters where noted: it is the
tie-break order used by rankings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

EARTH_RADIUS_M = 6_371_000.0

# Infrastructure categories: name -> (radius in metres, tag tests).
# A test "k=v" passes when tag k equals v exactly; "k=*" when key k exists.
INFRA_CATEGORIES: dict[str, tuple[int, tuple[str, ...]]] = {
    "railway_stations": (1000, ("railway=station", "railway=halt")),
    "metro_stations": (1000, ("station=subway", "railway=subway")),
    "bus_stops": (500, ("highway=bus_stop", "public_transport=platform")),
    "colleges": (1500, ("amenity=college", "amenity=university")),
    "schools": (1000, ("amenity=school",)),
    "offices": (1000, ("office=*",)),
    "malls": (2000, ("shop=mall", "shop=department_store")),
    "hospitals": (1000, ("amenity=hospital", "amenity=clinic")),
    "parking_lots": (500, ("amenity=parking",)),
    "tourist_spots": (2000, ("tourism=*", "historic=*")),
    "existing_cafes": (500, ("amenity=cafe",)),
    "existing_restaurants": (500, ("amenity=restaurant",)),
    "existing_gyms": (1000, ("leisure=fitness_centre",)),
}
INFRA_FEATURES: tuple[str, ...] = tuple(INFRA_CATEGORIES)

# Business types in tie-break order, with their map tag tests.
BUSINESS_TAGS: dict[str, tuple[str, ...]] = {
    "restaurant": ("amenity=restaurant",),
    "cafe": ("amenity=cafe",),
    "gym": ("leisure=fitness_centre", "leisure=sports_centre"),
    "pharmacy": ("amenity=pharmacy",),
    "beauty_salon": ("shop=beauty", "shop=hairdresser"),
    "store": ("shop=supermarket", "shop=convenience", "shop=department_store"),
    "school": ("amenity=school",),
    "lodging": ("tourism=hotel", "tourism=guest_house", "tourism=hostel"),
    "bar": ("amenity=bar", "amenity=pub"),
    "night_club": ("amenity=nightclub",),
}
BUSINESS_TYPES: tuple[str, ...] = tuple(BUSINESS_TAGS)
SUPPLY_RADIUS_M = 800

# Monthly revenue in lakhs and floor area in square feet per business type.
REVENUE_LAKHS: dict[str, float] = {
    "restaurant": 6.0, "cafe": 3.5, "gym": 2.5, "pharmacy": 4.0, "beauty_salon": 2.0,
    "store": 5.5, "school": 8.0, "lodging": 7.0, "bar": 5.0, "night_club": 6.5,
}
AREA_SQFT: dict[str, int] = {
    "restaurant": 800, "cafe": 500, "gym": 1500, "pharmacy": 300, "beauty_salon": 400,
    "store": 600, "school": 2000, "lodging": 3000, "bar": 700, "night_club": 1200,
}

# Inclusive uniform ranges of stand-in supply counts per business type.
SYNTHETIC_COUNT_RANGE: dict[str, tuple[int, int]] = {
    "restaurant": (5, 40), "cafe": (2, 20), "gym": (1, 10), "pharmacy": (5, 25),
    "beauty_salon": (3, 15), "store": (10, 60), "school": (1, 8), "lodging": (0, 10),
    "bar": (0, 8), "night_club": (0, 3),
}
SYNTHETIC_RATING_RANGE = (3.5, 4.8)

# Stand-in rating by nearby business count, for counts 0..26; larger counts get 4.8.
DENSITY_RATING: tuple[float, ...] = (
    0.0, 3.5, 3.6, 3.6, 3.7, 3.8, 3.8, 3.9, 3.9, 4.0, 4.0, 4.0, 4.1, 4.2,
    4.2, 4.2, 4.3, 4.3, 4.4, 4.5, 4.5, 4.5, 4.6, 4.7, 4.7, 4.8, 4.8,
)
DENSITY_RATING_CAP = 4.8

# Rating assumed for places when none of them is rated.
UNRATED_DEFAULT = 3.5

# Property rate fallback (rupees per square metre) and rent factor.
DEFAULT_RATE = 12000
RENT_FACTOR = 0.005

# Footfall scores: weighted sums of min-max-scaled components.
# "rail" = railway + metro stations; "study" = colleges + schools.
FOOTFALL_COMPONENTS: dict[str, tuple[str, ...]] = {
    "rail": ("railway_stations", "metro_stations"),
    "offices": ("offices",),
    "study": ("colleges", "schools"),
    "malls": ("malls",),
    "tourist_spots": ("tourist_spots",),
    "colleges": ("colleges",),
    "bus_stops": ("bus_stops",),
}
FOOTFALL_WEIGHTS: dict[str, tuple[tuple[str, float], ...]] = {
    "overall_footfall": (("rail", 0.30), ("offices", 0.25), ("study", 0.20),
                         ("malls", 0.15), ("tourist_spots", 0.10)),
    "morning_footfall": (("offices", 0.4), ("rail", 0.3), ("colleges", 0.2), ("bus_stops", 0.1)),
    "afternoon_footfall": (("malls", 0.4), ("offices", 0.3), ("tourist_spots", 0.2),
                           ("colleges", 0.1)),
    "evening_footfall": (("malls", 0.4), ("tourist_spots", 0.3), ("offices", 0.2), ("rail", 0.1)),
    "office_hr_footfall": (("offices", 0.5), ("rail", 0.3), ("bus_stops", 0.2)),
    "weekend_footfall": (("malls", 0.5), ("tourist_spots", 0.3), ("colleges", 0.2)),
}
FOOTFALL_SCORES: tuple[str, ...] = tuple(FOOTFALL_WEIGHTS)

# Dayparts compared for peak times, in tie-break order (afternoon is left out).
DAYPARTS: tuple[str, ...] = ("morning", "office_hr", "evening", "weekend")

CORE_FEATURES: tuple[str, ...] = INFRA_FEATURES[:10]
SUPPLY_MEASURES: tuple[str, ...] = ("count", "rating", "viability", "viability_norm")
SUPPLY_COLUMNS: tuple[str, ...] = tuple(
    f"{bt}_{m}" for bt in BUSINESS_TYPES for m in SUPPLY_MEASURES)
MERGED_FEATURES: tuple[str, ...] = (
    INFRA_FEATURES + SUPPLY_COLUMNS + ("reckoner_rate", "est_rent_sqft"))
MODEL_FEATURES: tuple[str, ...] = CORE_FEATURES + ("reckoner_rate", "est_rent_sqft") + FOOTFALL_SCORES
PEER_FEATURES: tuple[str, ...] = CORE_FEATURES + ("est_rent_sqft",)
SCENARIO_FEATURES: tuple[str, ...] = PEER_FEATURES
CLUSTER_FEATURES: tuple[str, ...] = (
    "overall_footfall", "office_hr_footfall", "weekend_footfall",
    "norm_offices", "norm_colleges", "norm_rent")

SPARSE_FRACTION = 0.4

MODEL_NAMES: tuple[str, ...] = ("MeanBaseline", "Ridge", "RandomForest", "GradientBoosting")
LEARNED_MODELS: tuple[str, ...] = MODEL_NAMES[1:]

# What opening a business usually takes, by what it does there. A general default
# for when no table of local rules is given.
PERMITS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Register the business and its tax number", ()),
    ("Confirm that planning rules allow this use of the premises", ()),
    ("Arrange waste collection and public liability insurance", ()),
    ("Register the kitchen and pass a hygiene inspection", ("restaurant", "cafe", "bar")),
    ("Apply for a permit to serve alcohol", ("bar", "night_club")),
    ("Have escape routes and capacity inspected", ("restaurant", "bar", "night_club", "gym", "lodging", "school")),
    ("Agree opening hours and noise limits with the neighbourhood authority", ("bar", "night_club")),
    ("Show staff qualifications", ("pharmacy", "school", "beauty_salon", "gym")),
    ("Obtain a permit to store and sell medicines", ("pharmacy",)),
    ("Set up guest registration", ("lodging",)),
)

INSIGHTS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("restaurant", "cafe"), "High food demand. Great for F&B businesses."),
    (("store", "pharmacy"), "Strong retail footfall. Ideal for commerce."),
    (("gym", "beauty_salon"), "Good residential base for personal services."),
)
DEFAULT_INSIGHT = "Balanced demographic profile."


@dataclass(frozen=True)
class CoordinateBox:
    """Inclusive latitude/longitude box that valid sites must lie in."""

    lat_min: float = -90.0
    lat_max: float = 90.0
    lng_min: float = -180.0
    lng_max: float = 180.0


@dataclass(frozen=True)
class ModelSettings:
    """Candidate model hyper-parameters; defaults are the published ones."""

    ridge_alpha: float = 10.0
    rf_trees: int = 200
    rf_depth: int = 10
    rf_min_leaf: int = 3
    gbt_rounds: int = 200
    gbt_depth: int = 5
    gbt_rate: float = 0.05
    gbt_min_leaf: int = 3
    seed: int = 42
    folds: int = 5
    candidates: tuple[str, ...] = field(default=MODEL_NAMES)
