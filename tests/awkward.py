"""Generators for a small dataset in which nearly every row is an edge case.

Values are sampled from short lists to force key collisions and duplicates. All names, password hashes
and corrupted responses are synthetic test data.
"""

import json
import math
import random
from datetime import timedelta

from tests.helpers import utc_datetime
from waymark.plans.replay import WRITE_KINDS
from waymark.sources.delimited import ACTIVITY_LAYOUT, BYTE_ORDER_MARK

NBSP = "\N{NO-BREAK SPACE}"
LARGE_ID = 2**40

SITE_NAME_SAMPLES = [
    "Phare",
    "PHARE",
    " Phare\t",
    "Kayak Club",
    "kayak",
    "Jean Dupont",
    "Émile Zola",
    "",
    " ",
    NBSP,
    'a,"b"\n',
]
DESCRIPTIONS = [
    None,
    "",
    " \n",
    "vue sur mer",
    "chez Anne Martin",
    "musée école",
    'x;"y"\\\r\nz 🦀',
]
COMMUNES = [
    "Brest",
    "Brest ",
    "BREST",
    "Quimper",
    "Vannes",
    "L'Île",
    "Inconnu",
    "",
    " ",
]
CODES = [
    None,
    "",
    " ",
    "00000",
    "nan",
    "01001",
    "01001 ",
    "29019",
    "29232",
    "56260",
    "99999",
]
DEPARTMENTS = ["Finistère", "Morbihan", "Côtes-d'Armor"]
LATITUDES = [None, 0.0, math.nan, 48.0, 48.001, 48.0037, 48.04, 95.0]
LONGITUDES = [None, 0.0, -4.0, -4.0023, -4.0023, -3.97]
USERNAMES = [
    "anne_m",
    "Anne_M",
    "a@b.example",
    "bob",
    "abcd\n",
    "",
    "user_2",
    "user_3",
    "user_9",
    "élan",
    "free_name",
]
TIMESTAMPS = [None, utc_datetime("2020-05-05"), utc_datetime("2024-02-15")]
DELETION_TIMESTAMPS = [None] * 6 + [
    utc_datetime("2024-01-16"),
    utc_datetime("2024-01-15T23:59:59"),
    utc_datetime("2020-01-01"),
]
FLAGS = [None, True, True, False]

ROLE_NAMES = [None, "", "admin", "Admin", "visiteur", "guide", "guide "]
BACK_OFFICE_KINDS = ["create_role", "update_role", "create_user", "set_account_state"]
SERVICE_KINDS = [kind for kind in WRITE_KINDS if kind not in BACK_OFFICE_KINDS]

USER_IDS = [*range(1, 10), LARGE_ID]
SITE_IDS = [-3, *range(1, 60), LARGE_ID]
ITINERARY_IDS = list(range(1, 25))
COMMUNE_IDS = list(range(1, 9))


def _random_poi(choice, position):
    latitudes = [None, "", "0", "NaN", "48,1", "48.0", " 48.0 ", "48.001"]
    address = choice(
        [
            None,
            "",
            "29019",
            "#",
            "1#a#b",
            *(f"{choice(CODES) or ''}#{choice(COMMUNES)}" for _ in range(20)),
        ]
    )
    categories = choice(
        [None, "", " ", "u#Park", "v# Park ", "u#Park|v#Park|", "u#A;B|b"]
    )
    raw_date = choice(
        [None, "", "2024-03-01", "2023-07-14", "2024-02-30", "01/02/2024"]
    )
    name = choice([None, *SITE_NAME_SAMPLES])
    longitude = choice([None, "-4.0", "-4.0023"])
    return (
        position,
        name,
        categories,
        choice(DESCRIPTIONS),
        choice(latitudes),
        longitude,
        address,
        raw_date,
    )


def _random_activity(choice):
    raw_date = choice(
        [
            None,
            "",
            "junk",
            "2024-01-02",
            "2024-01-02 01:00:00",
            "2024-01-02T02:00:00+01:00",
            "2024-13-01",
        ]
    )
    geo_point = choice([None, "", "48.001, -4.0", "48.1,y", "48,1, 4,5"])
    location = (
        choice(LATITUDES),
        choice(LONGITUDES),
        choice(CODES),
        choice([None, *COMMUNES]),
    )
    categories = choice([None, "", "Voile"]), choice([None, "Scène"])
    return (
        raw_date,
        choice([None, *SITE_NAME_SAMPLES]),
        *location,
        *categories,
        choice(DESCRIPTIONS),
        geo_point,
    )


def _random_official_commune(choice, position):
    department = choice([None, "29", "29 ", "56", "22", "02"]), choice(
        [None, *DEPARTMENTS * 3]
    )
    return position, *department, choice(CODES), choice([None, *COMMUNES])


def _random_lines(choice):
    def quote_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    def random_record():
        fields = [
            "ref",
            *map(quote_field, _random_activity(choice)),
            "web",
            "",
            "extra",
        ]
        return ";".join(fields[: choice([0, 1, 5, 12, 12, 12, 12, 13, 14])])

    header = ";".join(["Ref", *ACTIVITY_LAYOUT.headers.values(), "Web"])
    files = {
        "a.csv": [BYTE_ORDER_MARK + header, *(random_record() for _ in range(80))],
        "header_only.csv": [header],
        "no_codes.csv": [header.replace(";point_geo", ""), "r;;x", "r;;y;;;00000"],
        "two_placeholders.csv": [header, "r;;x", "r;;y;;;nan"],
    }
    lines = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _random_label_body(choice):
    def random_item():
        fields = {
            "code_insee": choice([*CODES, 29019]),
            "nom": choice([None, *COMMUNES]),
        }
        return choice(
            [
                fields,
                fields,
                {"fields": fields},
                {"fields": None, **fields},
                {"Nom": "x"},
                "text",
                None,
            ]
        )

    items = [random_item() for _ in range(choice(range(7)))]
    payloads = [{"records": items}, {"results": items}] * 4
    payloads += [{"records": None, "results": items}, {"records": {}}, items]
    body = json.dumps(choice(payloads))
    return choice([body] * 8 + [body[:-3], body + " x", "", None])


def _random_translation_body(choice):
    items = [
        f"{choice(['<li>', '<LI class=a>'])}{choice(COMMUNES + DEPARTMENTS)}&nbsp;: {choice(['Ker', '<b>K&#235;r</b>', ''])}"
        + choice(["</li>", "", "</li><li>Accueil</li>", "</li><!-- <li>a : b</li> -->"])
        for _ in range(choice(range(9)))
    ]
    return choice([f"<ul>{''.join(items)}</ul><p>c : d</p>"] * 8 + ["", None])


def _random_fetch(choice, fetch_id):
    feed = choice(["labels", "translations"])
    body = (
        _random_label_body(choice)
        if feed == "labels"
        else _random_translation_body(choice)
    )
    fetched_at = utc_datetime("2024-01-01") + timedelta(days=choice(range(4)))
    return (
        fetch_id,
        feed,
        f"https://{choice(range(9))}.example",
        fetched_at,
        choice([200] * 5 + [503, None]),
        body,
    )


def request(
    choice,
    request_id,
    kinds=(*SERVICE_KINDS, "get_site", "get_itinerary", "login", "login", "login"),
):
    """Generate a request with arguments randomly set, regardless of kind. Some IDs refer to rows not yet created."""
    site_ids = [None, 99, LARGE_ID + 1, LARGE_ID + 2, *SITE_IDS[:12]]
    stops = [
        {"site_id": choice(site_ids), "ordre_visite": choice([None, *range(20)])}
        for _ in range(choice(range(4)))
    ]
    kind = choice(kinds)
    site_values = {
        "commune_id": choice([None, 99, *COMMUNE_IDS]),
        "nom": choice([None, *SITE_NAME_SAMPLES]),
        "description": choice(DESCRIPTIONS),
        "est_activite": choice(FLAGS),
        "est_lieu": choice(FLAGS),
        "latitude": choice([None, 0.0, 48.5]),
        "longitude": choice(LONGITUDES),
    }
    return {
        "request_id": request_id,
        "requested_at": utc_datetime("2024-02-10")
        + timedelta(minutes=5 * choice(range(30))),
        "kind": kind,
        "user_id": choice([None, 20, 21, LARGE_ID + 1, LARGE_ID + 2, *USER_IDS]),
        "site_id": choice(site_ids),
        "parcours_id": choice([None, 25, 26, 99, *ITINERARY_IDS[:12]]),
        "role_id": choice([None, None, 0, 1, 2, 3, 4]),
        "new_user_id": choice([None, 1, 2, 20, 21, LARGE_ID + 9]),
        "username": choice(
            [None, *USERNAMES[: 2 if kind == "login" else None], "new_1", "new_2"]
        ),
        "password_hash": choice([None, "made-up", "made-up", ""]),
        "stops": choice([None, stops, stops, stops, [*stops, None]]),
        **choice([site_values] * 6 + [{}]),
    }


def random_back_office_request(choice, request_id, kinds=tuple(BACK_OFFICE_KINDS)):
    fields = [
        choice([None, "password_hash", "anonymized", "deleted_at", "username"])
        for _ in range(choice(range(4)))
    ]
    state = {
        "anonymized": choice(FLAGS),
        "deleted_at": choice(TIMESTAMPS),
        "set_fields": choice([None, *[fields] * 5]),
    }
    return request(choice, request_id, kinds) | state | {"nom_role": choice(ROLE_NAMES)}


def generate_catalog_tables(rng):
    choice = rng.choice

    def random_audit_fields():
        return choice(TIMESTAMPS), choice(TIMESTAMPS), choice(DELETION_TIMESTAMPS)

    def random_site(site_id):
        attributes = (
            choice(SITE_NAME_SAMPLES),
            choice(FLAGS),
            choice(FLAGS),
            choice(DESCRIPTIONS),
        )
        foreign_keys = choice([77, *COMMUNE_IDS[:6]]), choice([None, 77, *USER_IDS])
        return (
            site_id,
            *attributes,
            choice(LATITUDES + LATITUDES[3:7] * 2),
            choice(LONGITUDES),
            *foreign_keys,
            choice(FLAGS),
            *random_audit_fields(),
        )

    stop_keys = {
        (choice([77, *ITINERARY_IDS[:-2]]), choice([77, *SITE_IDS[:14]]))
        for _ in range(130)
    }
    return {
        "departments": [
            (1, "Finistère", "stale"),
            (4, "Unused", None),
            (5, "Côtes-d'Armor", None),
        ],
        "communes": [
            (1, "Brest", "Ker", "29019", True, 1),
            (2, "Brest", None, "01001", None, 1),
            (3, "Brest", "old", None, False, 1),
            (4, "Quimper", None, None, True, 77),
            (5, " ", "", "", None, 1),
            (6, "Quimper", None, "29019", False, 5),
            (7, "Empty", None, "77777", False, 5),
            (8, " ", None, None, False, 5),
        ],
        "accounts": [
            (
                user_id,
                name,
                "made-up",
                choice([1, 2, 2, 9]),
                choice([None, False, True]),
                *random_audit_fields(),
            )
            for user_id, name in zip(USER_IDS, USERNAMES)
        ]
        + [
            (
                15,
                "long_idle",
                "made-up",
                2,
                False,
                utc_datetime("2020-05-05"),
                None,
                None,
            )
        ],
        "sites": [random_site(site_id) for site_id in SITE_IDS],
        "itineraries": [
            (
                itinerary_id,
                choice(SITE_NAME_SAMPLES),
                choice([77, *USER_IDS[:4]]),
                *random_audit_fields(),
            )
            for itinerary_id in ITINERARY_IDS
        ],
        "itinerary_stops": [
            (stop_id, *key, choice([None, 1, 2, 3, 9]))
            for stop_id, key in enumerate(sorted(stop_keys))
        ],
    }


def tables(seed=0):
    rng = random.Random(seed)
    choice = rng.choice
    activities = [_random_activity(choice) for _ in range(200)]
    requests = [request(choice, request_id) for request_id in range(-5, 500)]
    return generate_catalog_tables(rng) | {
        "poi_feed": [_random_poi(choice, position * 7) for position in range(400)],
        "activity_feed": [
            (position, *row)
            for position, row in enumerate(activities + activities[:20])
        ],
        "activity_lines": _random_lines(choice),
        "gazetteer": [
            _random_official_commune(choice, position) for position in range(40)
        ],
        "web_fetches": [_random_fetch(choice, fetch_id) for fetch_id in range(70)],
        "api_requests": requests + rng.sample(requests, 40),
        "admin_requests": [
            random_back_office_request(choice, request_id) for request_id in range(200)
        ]
        * 2,
    }
