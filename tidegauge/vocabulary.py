"""Default reference data: the monitored event types, countries and sea areas."""

from itertools import chain

# Hostile CAMEO root codes, as (code, name, severity weight in the index).
HOSTILE_EVENT_TYPES = (
    ("13", "Threaten", 1.0),
    ("14", "Protest/Demand", 1.2),
    ("15", "Force Posture", 1.5),
    ("16", "Reduce Relations", 1.8),
    ("17", "Coerce", 2.2),
    ("18", "Assault", 2.8),
    ("19", "Fight", 3.5),
)
HOSTILE_CODES = tuple(code for code, _, _ in HOSTILE_EVENT_TYPES)
CODE_LABELS = {code: f"{code}: {name}" for code, name, _ in HOSTILE_EVENT_TYPES}
CODE_SEVERITIES = {code: severity for code, _, severity in HOSTILE_EVENT_TYPES}
VIOLENT_CODES = ("18", "19")
ROOT_CODES = tuple(f"{number:02d}" for number in range(1, 21))

# One actor in an event must be the focal country, and the other must be one of the counterparts.
FOCAL_COUNTRY = "CHN"
COUNTERPARTS = ("BRN", "IDN", "JPN", "MYS", "PHL", "TWN", "USA", "VNM")

# Keywords matched against a report's place name or URL to assign it to a monitored sea area: the
# name of each area and the disputed features within it.
SEA_NAMES = {
    "south": "south china sea",
    "east": "east china sea",
    "strait": "taiwan strait",
}
SEA_FEATURES = {
    "south": (
        "ayungin",
        "huangyan",
        "luconia",
        "natuna",
        "nine-dash",
        "paracel",
        "pratas",
        "reed bank",
        "sabina shoal",
        "scarborough",
        "second thomas",
        "spratly",
        "vanguard bank",
        "west philippine",
        "whitsun",
    ),
    "east": ("diaoyu", "senkaku"),
    "strait": (),
}
AREA_KEYWORDS = {area: (name, *SEA_FEATURES[area]) for area, name in SEA_NAMES.items()}

# Sea names come first because they match most often and the search short-circuits on a match.
KEYWORDS = (*SEA_NAMES.values(), *chain(*SEA_FEATURES.values()))

# Index categories, from lowest to highest tension.
CATEGORIES = ("Low", "Medium", "High", "Severe")
