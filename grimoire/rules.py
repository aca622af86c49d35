"""Scope rules and fixed parameters of the card-design warehouse.

The values below define which cards and sets count as paper-constructed play. They are plain
data so that callers can pass other lists to the scope operators.
"""

# Formats whose Legal or Restricted status makes a card playable in paper constructed play.
PAPER_FORMATS = (
    "commander",
    "legacy",
    "modern",
    "oathbreaker",
    "oldschool",
    "pauper",
    "penny",
    "pioneer",
    "premodern",
    "standard",
    "vintage",
)

# Legality statuses that count as playable.
PLAYABLE_STATUSES = ("Legal", "Restricted")

# Card layouts that are not constructed-play cards (compared lower-cased).
DENIED_LAYOUTS = (
    "augment",
    "emblem",
    "host",
    "planar",
    "reversible_card",
    "scheme",
    "token",
    "vanguard",
)

# Supertypes, types and subtypes of non-constructed game objects (compared lower-cased).
DENIED_SUPERTYPES = ("host",)
DENIED_TYPES = (
    "conspiracy",
    "eaturecray",
    "ever",
    "phenome-nom",
    "phenomenon",
    "plane",
    "scariest",
    "scheme",
    "see",
    "stickers",
    "universewalker",
    "you'll",
)
DENIED_SUBTYPES = ("attraction", "contraption", "dungeon")

# Codes of joke sets (compared case-sensitively).
UNSET_CODES = (
    "PUNH",
    "PUNK",
    "PUST",
    "SUNF",
    "UGL",
    "ULST",
    "UND",
    "UNF",
    "UNH",
    "UNK",
    "UST",
)

# Sets excluded by hand.
MANUALLY_EXCLUDED_SETS = ("PMEI",)

# Set types that are not paper-playable (compared lower-cased).
DENIED_SET_TYPES = ("memorabilia", "minigame", "token")

# First-matching-reason order for cards and sets.
CARD_EXCLUSION_REASONS = (
    "funny",
    "nonstandard_layout",
    "nonstandard_type",
    "not_paper_playable",
    "from_unset",
)
SET_EXCLUSION_REASONS = ("manually_excluded", "not_paper_playable")

# Release-period cut points: a year below each bound falls in the matching label; later years
# and unknown years fall in the last label.
RELEASE_PERIOD_BOUNDS = (1996, 2001, 2006, 2011, 2016, 2021)
RELEASE_PERIOD_LABELS = (
    "1993-1995",
    "1996-2000",
    "2001-2005",
    "2006-2010",
    "2011-2015",
    "2016-2020",
    "2021-Present",
)

# Weight of one ruling in the design complexity score.
RULINGS_WEIGHT = 10

# Card colors: (flag column suffix, color symbol, display name).
COLORS = (
    ("white", "W", "White"),
    ("blue", "U", "Blue"),
    ("black", "B", "Black"),
    ("red", "R", "Red"),
    ("green", "G", "Green"),
)

# Card types that get their own flag in the semantic layer.
CARD_TYPES = ("creature", "artifact", "enchantment", "instant", "sorcery", "land", "planeswalker")
PERMANENT_TYPES = ("creature", "artifact", "enchantment", "planeswalker", "land")
NON_PERMANENT_TYPES = ("instant", "sorcery")
