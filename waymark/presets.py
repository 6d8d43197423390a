"""Default values, keywords, patterns and thresholds for the Breton tourism catalog."""

from datetime import UTC, datetime, timedelta

# Jobs never read the system clock. They use this run time unless the caller passes one, as the CLI does.
DEFAULT_RUN_TIME = datetime(2024, 2, 15, tzinfo=UTC)

# Time zone of the dates in the point-of-interest feed.
FEED_TIME_ZONE = "Europe/Paris"

# Defaults for missing values.
UNKNOWN_NAME = "Inconnu"
UNKNOWN_CODE = "00000"
OTHER_CATEGORY = "Autre"
MISSING_DESCRIPTION = "Description non renseignée"

# Sentinel values that upstream sources use for a missing commune code.
PLACEHOLDER_CODES = (UNKNOWN_CODE, "nan")

# Strings parsed as true, after trimming and lowercasing.
TRUE_STRINGS = ("true", "1", "vrai", "yes")

# Two consecutive capitalized words are treated as a person's name: accent-aware at ingestion, ASCII at publication.
# These are heuristics and do not guarantee anonymity.
PERSON_NAME_ACCENTED = r"[A-ZÀ-Ÿ][a-zà-ÿ]+\s+[A-ZÀ-Ÿ][a-zà-ÿ]+"
PERSON_NAME_ASCII = r"[A-Z][a-z]+\s+[A-Z][a-z]+"

# Usernames matching this pattern are considered non-identifying.
SAFE_USERNAME_PATTERN = r"[a-z0-9_]{4,20}"

# Replacements for masked text. Prefixes are followed by the row's position or ID.
MASKED_DESCRIPTION = "Description disponible sur demande"
MASKED_POI_PREFIX = "Site touristique #"
MASKED_ACTIVITY_PREFIX = "Activité touristique #"
PUBLIC_PLACE_PREFIX = "Lieu #"
PUBLIC_ACTIVITY_PREFIX = "Activité #"
PUBLIC_SITE_PREFIX = "Site #"
PSEUDONYM_PREFIX = "user"

# Letters preserved by name normalization, as the body of a regex character class.
NAME_LETTERS = "a-zàâäéèêëïîôöùûüç"

# A point of interest is classified as an activity if its normalized name contains one of these keywords.
ACTIVITY_KEYWORDS = (
    "visite",
    "surfing",
    "canoe",
    "canoë",
    "kayak",
    "balade",
    "voile",
    "tennis",
    "piscine",
    "surf",
    "nautique",
    "nautic",
    "cyclotouriste",
    "cinéma",
    "cine",
    "climb",
    "golf",
    "vélos",
    "velo",
    "gym",
    "pilates",
    "karting",
    "randos",
    "concert",
    "théâtre",
    "spectacle",
    "rando",
    "expo",
    "exposition",
    "sortie",
    "rencontres",
    "marche",
    "yoga",
    "relaxation",
    "soirée jeux",
    "contée",
    "vente directe",
    "handball",
    "stage",
    "soirée",
    "initiation pêche",
    "atelier cuisine",
    "journée immersion",
)

# Number of department name pairs at the end of each translation page.
DEPARTMENTS_PER_PAGE = 4

# Departments and their Breton names, added on every load because the translation pages omit them.
SEED_DEPARTMENTS = (("Côtes-d'Armor", "Aodoù-an-Arvor"),)

# Initial roles for a new catalog, as (ID, name) pairs.
SEED_ROLES = ((1, "admin"), (2, "visiteur"), (3, "prestataire"))
ADMIN_ROLE_ID = 1
VISITOR_ROLE_ID = 2

# Retention period for soft-deleted rows.
RETENTION = timedelta(days=30)

# Retention period for inactive accounts.
INACTIVITY_LIMIT = timedelta(days=3 * 365)

# A burst is more than MAX_LOGIN_ATTEMPTS attempts with at most LOGIN_BURST_GAP between consecutive attempts.
MAX_LOGIN_ATTEMPTS = 5
LOGIN_BURST_GAP = timedelta(minutes=10)
