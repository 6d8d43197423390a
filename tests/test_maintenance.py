"""Tests for the catalogue state after write jobs. Job reports are compared against SQL elsewhere."""

from datetime import timedelta

import pytest

from tests.helpers import (
    assert_rows,
    utc_datetime,
    create_catalog,
    collect_column,
    make_request_rows,
    collect_sorted_rows,
    table,
    write_inputs,
)
from tests.service import EXPIRED, PASSWORD_HASH, INITIAL_TABLES, ServiceHarness
from waymark.jobs import load, maintain, protect, publish
from waymark.operators.constraints import find_violations
from waymark.plans import accounts, audits, repairs, views
from waymark.presets import DEFAULT_RUN_TIME, INACTIVITY_LIMIT
from waymark.workspace import Workspace


@pytest.fixture
def service(spark, tmp_path):
    return ServiceHarness(spark, tmp_path)


def make_registration_request(username):
    return {
        "kind": "register",
        "username": username,
        "password_hash": PASSWORD_HASH,
        "role_id": 1,
    }


def test_requests_are_applied_once_and_ids_are_never_reused(service):
    service.run(
        maintain.register_users,
        make_registration_request("new"),
        make_registration_request("new"),
        make_registration_request("creator"),
        make_registration_request(None),
    )
    assert service.reasons(maintain.register_users) == ["taken", "taken", "invalid"]
    assert service.stored("accounts")[-1] == (
        4,
        "new",
        PASSWORD_HASH,
        2,
        False,
        DEFAULT_RUN_TIME,
        DEFAULT_RUN_TIME,
        None,
    )

    service.run(
        protect.erase_users,
        *({"kind": "erase_user", "user_id": user_id} for user_id in (4, 2, 1, None))
    )
    assert service.reasons(protect.erase_users) == ["blocked", "not_found"]
    assert service.stored("sites", "site_id", "prestataire_id") == [
        (1, None),
        (2, None),
    ]

    assert collect_sorted_rows(
        service.run(maintain.register_users, make_registration_request("later")),
        "user_id",
    ) == [(5,)]
    assert service.stored("accounts", "user_id") == [(1,), (3,), (5,)]

    assert service.run(maintain.register_users).isEmpty()
    assert service.work.store.tables.folder.version == 3


def test_late_request_is_applied_and_redelivered_request_is_skipped(service):
    def erase_user(request_id, user_id):
        service.next_id = request_id
        return collect_sorted_rows(
            service.run(
                protect.erase_users, {"kind": "erase_user", "user_id": user_id}
            ),
            "user_id",
            "status",
        )

    assert [erase_user(10, 2), erase_user(5, 3), erase_user(10, 2)] == [
        [(2, "erased")],
        [(3, "erased")],
        [],
    ]
    assert service.stored("accounts", "user_id") == [(1,)]


@pytest.mark.parametrize(
    ("job", "gone"),
    [
        (protect.erase_users, {"provider"}),
        (protect.purge_expired, {"provider", "Port", "Old"}),
    ],
)
def test_deleted_rows_remain_only_in_reported_folders(service, job, gone):
    service.run(load.create_catalog)
    service.run(maintain.register_users, make_registration_request("newcomer"))
    service.run(protect.sweep_usernames)
    service.run(job, {"kind": "erase_user", "user_id": 2})
    stale_folders = service.folders_holding(*gone)
    reported_folders = service.work.last_report(job.__name__)["folders_to_expire"]
    assert len(stale_folders) == len(gone) + 1
    assert stale_folders == {
        folder for folder in reported_folders if "itinerary_stops" not in folder
    }


def test_account_patches_keep_usernames_unique(service):
    patches = [
        (1, "taken", None),
        (2, "taken", 2),
        (2, "", 2),
        (1, "last", 0),
        (3, "provider", None),
        (3, None, 9),
        (9, "x", 1),
    ]
    requests = (
        {"kind": "update_user", "user_id": i, "username": name, "role_id": role}
        for i, name, role in patches
    )
    patched_df = service.run(maintain.patch_users, *requests)
    assert_rows(
        patched_df,
        [
            (1, "last", 1, DEFAULT_RUN_TIME, 2),
            (2, "provider", 2, DEFAULT_RUN_TIME, 1),
            (3, "Anne Martin", 1, None, 0),
        ],
    )
    assert service.reasons(maintain.patch_users) == [
        "taken",
        "taken",
        "unknown_role",
        "not_found",
    ]


def test_pseudonymization_is_rejected_on_username_collision(service):
    service.run(maintain.register_users, make_registration_request("user_1"))
    service.run(
        protect.pseudonymize_users,
        *({"kind": "anonymize_user", "user_id": user_id} for user_id in (1, 3, 9))
    )
    assert service.stored("accounts", "user_id", "username", "anonymized") == [
        (1, "creator", None),
        (2, "provider", None),
        (3, "user_3", True),
        (4, "user_1", False),
    ]


def test_only_accounts_without_recent_activity_expire(spark, tmp_path):
    cutoff = DEFAULT_RUN_TIME - INACTIVITY_LIMIT
    recent_time = utc_datetime("2024-02-10")
    before_cutoff = cutoff - timedelta(seconds=1)
    overrides = {
        "idle": {},
        "on_the_limit": {"created_at": cutoff},
        "administrator": {"role_id": 1},
        "deleted_before": {"deleted_at": EXPIRED},
        "of_unknown_age": {"created_at": None},
        "updated": {"updated_at": recent_time},
        **dict.fromkeys(
            ["has_a_site", "has_an_itinerary", "made_a_request", "logged_in"], {}
        ),
    }
    user_ids = {name: user_id for user_id, name in enumerate(overrides)}
    data_dir = write_inputs(
        tmp_path / "data",
        accounts=[
            {
                "user_id": user_ids[name],
                "username": name,
                "role_id": 2,
                "created_at": before_cutoff,
            }
            | overrides[name]
            for name in user_ids
        ],
        sites=[
            {
                "site_id": 1,
                "prestataire_id": user_ids["has_a_site"],
                "updated_at": recent_time,
            }
        ],
        itineraries=[
            {
                "parcours_id": 1,
                "createur_id": user_ids["has_an_itinerary"],
                "created_at": recent_time,
            }
        ],
        api_requests=make_request_rows(
            {"kind": "update_user", "user_id": user_ids["made_a_request"]},
            {"kind": "login", "username": "logged_in"},
        ),
    )
    for trust_log in (False, True):
        expired_df = protect.expire_inactive_users(
            spark, data_dir, str(tmp_path), trust_short_log=trust_log
        )
        workspace = Workspace(spark, data_dir, str(tmp_path))
        assert (collect_sorted_rows(expired_df), workspace.store.version) == (
            [(user_ids["idle"], before_cutoff)],
            int(trust_log),
        )
    deleted_rows = collect_sorted_rows(
        workspace.catalog["accounts"].dropna(subset="deleted_at"),
        "username",
        "deleted_at",
    )
    assert deleted_rows == [("deleted_before", EXPIRED), ("idle", DEFAULT_RUN_TIME)]
    log_coverage = {
        "log_starts_at": "2024-02-10T00:00:00+00:00",
        "log_covers_limit": False,
    }
    assert workspace.last_report("expire_inactive_users") == {
        "n_idle": 1,
        "n_expired": 1,
        **log_coverage,
    }


def test_rejected_itinerary_leaves_no_partial_writes(service):
    def make_itinerary_request(*site_ids):
        stops = [{"site_id": site_id, "ordre_visite": 1} for site_id in site_ids]
        return {"kind": "create_itinerary", "nom": "New", "user_id": 3, "stops": stops}

    service.run(
        maintain.create_sites, {"kind": "create_site", "nom": "Plage", "commune_id": 1}
    )
    service.run(
        maintain.create_itineraries,
        make_itinerary_request(1, 1),
        make_itinerary_request(1, 9),
        make_itinerary_request(3, 1),
        make_itinerary_request(),
    )
    assert service.reasons(maintain.create_itineraries) == [
        "repeated_site",
        "unknown_site",
    ]
    assert service.stored("itineraries", "parcours_id", "created_at")[2:] == [
        (3, DEFAULT_RUN_TIME),
        (4, DEFAULT_RUN_TIME),
    ]
    assert service.stored("itinerary_stops")[3:] == [(4, 3, 3, 1), (5, 3, 1, 1)]


def test_patched_site_is_masked_in_public_listing(service):
    service.run(
        maintain.patch_sites,
        {"kind": "update_site", "site_id": 1, "nom": "Anne Martin", "est_lieu": True},
    )
    assert collect_sorted_rows(
        service.run(publish.public_sites), "nom_site", "latitude"
    ) == [("Lieu #1", None)]
    assert collect_sorted_rows(
        service.run(publish.provider_sites), "nom_site", "latitude"
    ) == [("Anne Martin", 48.0)]


def test_account_rekey_cascades_to_sites_and_itineraries(service):
    id_changes = [(1, 10), (1, 11), (3, 10), (2, 3), (2, 20)]
    service.run(
        maintain.rekey_users,
        *(
            {"kind": "rekey_user", "user_id": old_id, "new_user_id": new_id}
            for old_id, new_id in id_changes
        )
    )
    assert service.reasons(maintain.rekey_users) == [
        "superseded",
        "superseded",
        "taken",
    ]
    assert service.stored("accounts", "user_id") == [(3,), (10,), (20,)]
    assert service.stored("sites", "prestataire_id") == [(None,), (20,)]
    assert service.stored("itineraries", "createur_id") == [(10,), (10,)]


def test_commune_can_be_deleted_after_its_sites_are_deleted(service):
    commune_request = {"kind": "delete_commune", "commune_id": 1}
    role_request = {"kind": "delete_role", "role_id": 2}
    service.run(
        maintain.delete_unreferenced, commune_request, role_request, role_request
    )
    assert service.reasons(maintain.delete_unreferenced) == ["blocked", "not_found"]
    service.run(
        maintain.delete_with_stops,
        *({"kind": "delete_site", "site_id": site_id} for site_id in (1, 2))
    )
    service.run(maintain.delete_unreferenced, commune_request)
    assert service.stored("communes", "commune_id") == [(2,)]
    assert service.stored("roles", "role_id") == [(1,), (3,)]
    assert (service.stored("itinerary_stops"), len(service.stored("itineraries"))) == (
        [],
        2,
    )


def test_purge_preserves_constraints_and_is_idempotent(service):
    service.run(protect.purge_expired)
    purge_counts = {
        "n_purged_accounts": 1,
        "n_purged_sites": 1,
        "n_purged_itineraries": 1,
        "n_purged": 3,
    }
    other_fields = {
        "n_blocked_accounts": 1,
        "folders_to_expire": [],
        "folders_in_use": [],
    }
    assert service.work.last_report("purge_expired") == purge_counts | other_fields
    assert service.stored("itinerary_stops") == [(1, 1, 1, 5)]
    assert_rows(find_violations(service.work.catalog), [])
    assert_rows(service.run(protect.purge_expired), [("accounts", 1, "blocked")])


def test_username_sweep_stores_pseudonyms(service):
    service.run(protect.sweep_usernames)
    assert service.work.last_report("sweep_usernames") == {"n_renamed": 1}
    assert service.stored("accounts", "user_id", "username", "anonymized")[2] == (
        3,
        "user_3",
        True,
    )


def test_accounts_can_be_seeded_with_a_role(spark):
    seed_requests = make_request_rows(
        make_registration_request("creator"),
        make_registration_request("boss") | {"role_id": 9},
        make_registration_request("boss"),
    )
    change = accounts.create_users(
        create_catalog(spark, **INITIAL_TABLES),
        table(spark, "api_requests", seed_requests),
        DEFAULT_RUN_TIME,
    )
    assert collect_sorted_rows(change.outcome, "request_id", "status", "role_id") == [
        (1, "taken", None),
        (2, "unknown_role", None),
        (3, "created", 1),
    ]


def test_active_only_itinerary_listing_excludes_soft_deleted_records(spark):
    itinerary_rows = [
        {"parcours_id": itinerary_id, "nom_parcours": "Tour", "createur_id": user_id}
        for itinerary_id, user_id in ((1, 3), (2, 1))
    ]
    catalog = create_catalog(spark, **INITIAL_TABLES | {"itineraries": itinerary_rows})
    listing_df = views.itineraries(catalog, views.Audience.PRIVILEGED, active_only=True)
    assert collect_sorted_rows(listing_df, "parcours_id", "sites") == [
        (1, [(1, 5, None, 48.0)])
    ]


def test_repairs_remove_dangling_keys_and_duplicate_stops(spark, awkward_dir, tmp_path):
    actions_df = load.repair_dangling_keys(spark, awkward_dir, str(tmp_path))
    merges_df = load.merge_duplicate_sites(spark, awkward_dir, str(tmp_path))
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    assert set(
        collect_sorted_rows(find_violations(workspace.catalog), "column_name", "rule")
    ) <= {("code_insee", "unique")}
    assert (
        workspace.rejects("repair_dangling_keys").n_rows
        == actions_df.filter("action = 'removed'").count()
        > 0
    )
    assert (
        merges_df.count() > 0
        and merges_df.join(workspace.catalog["itinerary_stops"], "site_id").isEmpty()
    )


def test_site_merge_reassigns_stops_to_canonical_site(spark):
    names = ["Bal 1", "BAL-1", "Bal 2"]
    sites = [
        {"site_id": site_id, "nom_site": name, "commune_id": 1}
        for site_id, name in enumerate(names)
    ]
    catalog = create_catalog(
        spark,
        sites=sites,
        itinerary_stops=[(1, 1, 0, 9), (2, 1, 1, 3), (3, 2, 1, 1), (4, 2, 2, 2)],
    )
    change = repairs.merge_duplicate_sites(catalog, DEFAULT_RUN_TIME)
    assert collect_column(change.tables["sites"], "deleted_at", "site_id") == [
        None,
        DEFAULT_RUN_TIME,
        None,
    ]
    assert_rows(
        change.tables["itinerary_stops"], [(2, 1, 0, 3), (3, 2, 0, 1), (4, 2, 2, 2)]
    )


def test_site_merge_skips_distant_name_matches_and_preserves_coordinates_and_provider(
    spark,
):
    input_rows = [
        (1, "Parking", 48.0, 7),
        (2, "Parking", 48.05, 7),
        (3, "Parking", 48.0497, None),
        (4, "Parking", None, None),
        (5, "Parking", 48.0, 8),
        (6, "Musée", 0.0, None),
        (7, "Musée", 48.2, 9),
    ]
    columns = ["site_id", "nom_site", "latitude", "prestataire_id"]
    sites = [
        dict(zip(columns, row), commune_id=1, longitude=-4.0) for row in input_rows
    ]
    change = repairs.merge_duplicate_sites(
        create_catalog(spark, sites=sites), DEFAULT_RUN_TIME
    )
    assert_rows(change.outcome, [(3, 2), (7, 6)])
    assert_rows(
        change.rejects, [(4, 1, "ambiguous_place"), (5, 1, "provider_conflict")]
    )
    active_rows = collect_sorted_rows(
        change.tables["sites"].filter("deleted_at IS NULL"), *columns
    )
    assert active_rows == [
        input_rows[0],
        input_rows[1],
        input_rows[3],
        input_rows[4],
        (6, "Musée", 48.2, 9),
    ]


def test_misplaced_sites_are_detected_in_communes_of_any_size(spark):
    cases = [
        (1, 48.1, -4.1, None),
        (1, 48.2, -4.2, None),
        (1, 45.0, 2.0, "far"),
        (1, 0.0, 0.0, None),
        (2, 48.3, -4.3, None),
        (2, -4.3, 48.3, "swapped"),
        (3, 95.0, -4.0, "impossible"),
        (4, None, 400.0, "impossible"),
        (5, float("nan"), -4.0, None),
    ]
    columns = ["site_id", "commune_id", "latitude", "longitude"]
    catalog = create_catalog(
        spark,
        sites=[
            dict(zip(columns, (site_id, *row))) for site_id, row in enumerate(cases)
        ],
    )
    expected = [(site_id, row[-1]) for site_id, row in enumerate(cases) if row[-1]]
    assert (
        collect_sorted_rows(audits.misplaced_sites(catalog), "site_id", "verdict")
        == expected
    )
