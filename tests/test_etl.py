"""Tests for the feed-to-catalog ETL: transformation rules on small inputs and behavior across runs.

All personal names and corrupted responses are synthetic test data.
"""

import gzip
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    utc_datetime,
    create_catalog,
    collect_column,
    create_df,
    append_input_file,
    collect_sorted_rows,
    settings,
    table,
    write_inputs,
)
from waymark.jobs import clean, etl, ingest, load, stages
from waymark.plans import cleaning, extraction, loading, merging, staging
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize
from waymark.schemas import CATALOG
from waymark.sources.delimited import ACTIVITY_LAYOUT, POI_LAYOUT
from waymark.workspace import Workspace

NOON = utc_datetime("2024-02-15T12:00")
GAZETTEER = [
    (0, "29", "Finistère", "29019", "Brest"),
    (1, "01", "Ain", "01001", ""),
    (2, "02", "Ain", "02001", "Laon"),
]


def make_fetch_row(fetch_id, feed, body, url="https://a.example", status=200):
    return fetch_id, feed, url, utc_datetime("2024-01-01"), status, body


def create_wide_df(spark, *rows):
    defaults = {
        "origin": "poi",
        "nom_site": "Phare",
        "nom_commune": "Brest",
        "nom_department": "Finistère",
    }
    return create_df(
        spark,
        merging.WIDE_SCHEMA,
        [{"row_pos": position, **defaults, **row} for position, row in enumerate(rows)],
    )


def test_label_items_distinguish_missing_from_null(spark):
    bodies = [
        '{"records": [7, {"fields": {"code_insee": 29019, "nom": null}}, {"Nom": "x", "code_insee": " 1"}]}',
        '{"records": null, "results": [{"nom": "ignored"}]}',
        '{"results": [{"nom": "trailing"}]} text',
    ]
    fetches_df = table(
        spark,
        "web_fetches",
        [
            make_fetch_row(fetch_id, "labels", body)
            for fetch_id, body in enumerate(bodies)
        ],
    )
    assert_rows(
        extraction.label_items(fetches_df), [(0, 1, "29019", None), (0, 2, " 1", "")]
    )
    assert collect_sorted_rows(
        extraction.failed_fetches(fetches_df, "labels"), "fetch_id", "reason"
    ) == [(2, "malformed_json")]


def test_label_items_preserve_json_text_regardless_of_session_config(spark):
    bodies = [
        '{"results": [{"code_insee": 29019.0, "nom": 1.50}, {"code_insee": -1E+2, "nom": false}]}',
        r'{"results": [{"code_insee": "null=", "nom": "é\": 1,"}, "{\"nom\": 1}", {"nom": {"a=": [1.0, "b"]}}]}',
        '{"n": 1, "n": 2, "results": [{"nom": "first", "nom": "last"}]}',
        '{"results": [{"nom": "a"}]},"x":1',
        '{"results": [{"nom": "a"}]},0]',
        '{"results": [{"nom": 01}]}',
        "{'results': [{'nom': 'a'}]}",
        '{"results": [{"code_insee": "%s"}]}' % (r"\n" * 50_000),
    ]
    fetches_df = table(
        spark,
        "web_fetches",
        [
            make_fetch_row(fetch_id, "labels", body)
            for fetch_id, body in enumerate(bodies)
        ],
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": False}):
        assert collect_sorted_rows(extraction.label_items(fetches_df)) == [
            (0, 0, "29019.0", "1.50"),
            (0, 1, "-1E+2", "false"),
            (1, 0, "null=", 'é": 1,'),
            (1, 2, "", '{"a=":[1.0,"b"]}'),
            (2, 0, "", "last"),
            (7, 0, "\n" * 50_000, ""),
        ]
        assert collect_column(
            extraction.failed_fetches(fetches_df, "labels"), "fetch_id", "url"
        ) == [3, 4, 5, 6]


def test_clean_pois_deduplicates_fills_names_masks_and_classifies_in_order(spark):
    names = ["", "Kayak Club", "Kayak Club", None, "kayak"]
    feed_rows = [
        (position, name, "u#Bay", None, "48", "-4")
        for position, name in enumerate(names)
    ] + [(5, "")]
    cleaned = cleaning.clean_pois(
        staging.build_poi_documents(table(spark, "poi_feed", feed_rows), NOON), NOON
    )
    assert collect_sorted_rows(
        cleaned.rows,
        "row_pos",
        "nom_site",
        "anonymized",
        "est_activite",
        "code_insee",
        "nom_commune",
    ) == [
        (0, "Site touristique #0", True, False, "00000", "Inconnu"),
        (1, "Site touristique #1", True, False, "00000", "Inconnu"),
        (4, "kayak", False, True, "00000", "Inconnu"),
    ]
    assert dict(
        zip(cleaned.figures, cleaned.screened.agg(*cleaned.figures.values()).first())
    ) == {
        "n_duplicates": 2,
        "n_nameless": 1,
        "n_anonymized": 2,
    }


def test_unparseable_date_defaults_to_start_of_run_day(spark):
    feed_df = table(spark, "activity_feed", [(4, "junk", "Jean Dupont", 48.0, -4.0)])
    cleaned_df = cleaning.clean_activities(feed_df, NOON).rows
    assert collect_sorted_rows(cleaned_df, "nom_site", "created_at") == [
        ("Activité touristique #5", utc_datetime("2024-02-15"))
    ]


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        ("nom_commune string, nom_commune_breton string", [("A", ""), ("B", "")]),
        ("nom string, nom_breton string", [("A", ""), ("B", "")]),
        ("nom_department string, nom_department_breton string", [("", "C")]),
        ("word string, meaning string", [("", "")]),
    ],
)
def test_translation_layouts(spark, layout, expected):
    sites_df = create_df(
        spark, "nom_commune string, nom_department string", [("Brest", "Finistère")]
    )
    translations_df = create_df(
        spark,
        layout,
        [("Brest", "A"), ("Brest", "B"), ("Brest", "A"), ("Finistère", "C")],
    )
    assert (
        collect_sorted_rows(
            merging.with_translations(sites_df, translations_df),
            "nom_commune_breton",
            "nom_department_breton",
        )
        == expected
    )


def test_labels_without_usable_join_key_raise_error(spark):
    sites_df = create_df(spark, "nom_commune string, nom_department string", [])
    with pytest.raises(ValueError, match="nom_department"):
        merging.with_label(
            sites_df, create_df(spark, "code_insee string, nom_commune string", [])
        )


def test_upsert_departments_uses_last_distinct_translation(spark):
    wide_df = create_wide_df(
        spark, *({"nom_department_breton": name} for name in "xyx")
    )
    departments_df = loading.upsert_departments(
        create_catalog(spark, departments=[(7, "Finistère", "x")]), wide_df
    )
    assert_rows(
        departments_df,
        [
            (7, "Finistère", "y", "updated"),
            (8, "Côtes-d'Armor", "Aodoù-an-Arvor", "inserted"),
        ],
    )


def test_communes_without_code_are_matched_by_name(spark):
    codes_and_names = [
        ("1", "First"),
        ("1", "Second"),
        ("", "Stored"),
        ("", "New"),
        (None, "New"),
    ]
    wide_df = create_wide_df(
        spark,
        *({"code_insee": code, "nom_commune": name} for code, name in codes_and_names),
    )
    catalog = create_catalog(
        spark,
        departments=[(1, "Finistère")],
        communes=[(5, "Stored", None, None, None, 1)],
    )
    _, communes_df = loading.load_areas(catalog, wide_df)
    assert collect_sorted_rows(
        communes_df, "commune_id", "nom_commune", "code_insee"
    ) == [
        (5, "Stored", None),
        (6, "First", "1"),
        (7, "New", None),
    ]


@pytest.mark.parametrize(("use_codes", "expected"), [(False, [2, 2]), (True, [1, 2])])
def test_insee_codes_can_disambiguate_communes_with_same_name(
    spark, use_codes, expected
):
    catalog = create_catalog(
        spark, communes=[(1, "Brest", None, "29019"), (2, "Brest", None, "01001")]
    )
    wide_df = create_wide_df(
        spark, {"code_insee": "29019"}, {"code_insee": "29200", "nom_site": "Port"}
    )
    classified_df = loading.classify_sites(
        catalog, wide_df, catalog["communes"], use_codes
    )
    assert collect_column(classified_df, "commune_id", "row_pos") == expected


@pytest.fixture
def file_sources(tmp_path):
    """Write the three delimited feeds and the two web sources, and return their locations."""
    files = {
        "pois.csv": [
            ",".join(POI_LAYOUT.headers.values()),
            'Phare,u#Bay,"vue, mer",48.1,-4.5,29019#Brest,2024-01-05',
            "Jean Dupont,,,,,29019#Brest,",
            "Perdu,,,,,1#Ailleurs,",
        ],
        "activities.csv": [
            ";".join(ACTIVITY_LAYOUT.headers.values()),
            ";Voile;0;0;29019;Brest;;;;48.2, -4.4",
        ],
        "gazetteer.csv": [
            "code_department;nom_department;code_insee;nom_commune",
            "29;Finistère;29019;Brest",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    labels_json = '{"results": [{"code_insee": "29019"}]}'
    translations_html = "<li>Finistère : Penn-ar-Bed"
    append_input_file(
        tmp_path,
        "web_fetches",
        [
            make_fetch_row(1, "labels", labels_json),
            make_fetch_row(2, "translations", translations_html),
        ],
    )
    fetches_path = str(tmp_path / "web_fetches.parquet")
    return etl.SourceLocations(
        *(str(tmp_path / name) for name in files),
        labels=fetches_path,
        translations=fetches_path,
    )


def test_file_etl_recovers_from_crash_and_unavailable_sources(
    spark, tmp_path, file_sources, monkeypatch
):
    output_dir = str(tmp_path / "output")
    expected = [
        (1, "Phare", "Penn-ar-Bed"),
        (2, "Site touristique #1", "Penn-ar-Bed"),
        (3, "Voile", "Penn-ar-Bed"),
    ]

    def run_etl(locations):
        sites_df = etl.run_full_etl(spark, None, output_dir, locations=locations)
        return collect_sorted_rows(
            sites_df, "site_id", "nom_site", "nom_department_breton"
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "plan_load", lambda *_: 1 / 0)
        run_etl(replace(file_sources, labels=str(tmp_path / "gone")))
    workspace = Workspace(spark, None, output_dir)
    assert workspace.last_report("extracts_used") == dict.fromkeys(
        stages.SOURCES, "live"
    ) | {"labels": "empty"}
    assert not workspace.store.tables.entries

    assert run_etl(file_sources) == expected
    assert (
        run_etl(
            replace(
                file_sources,
                pois=str(tmp_path / "gone"),
                activities=file_sources.gazetteer,
            )
        )
        == expected
    )

    workspace = Workspace(spark, None, output_dir)
    fallbacks = {"pois": "snapshot", "activities": "snapshot"}
    assert (
        workspace.last_report("extracts_used")
        == dict.fromkeys(stages.SOURCES, "live") | fallbacks
    )
    assert workspace.last_report("load_catalog") == dict.fromkeys(CATALOG, 0) | {
        "roles": 3,
        "departments": 2,
        "communes": 1,
        "sites": 3,
    }
    assert collect_sorted_rows(
        workspace.catalog["communes"], "nom_commune", "label_cite_caractere"
    ) == [("Brest", True)]
    assert collect_sorted_rows(
        workspace.rejects("load_communes").read(), "nom_commune", "n_pois"
    ) == [("Ailleurs", 1)]
    reason_counts = collect_sorted_rows(
        workspace.rejects("load_sites").read().groupBy("reason").count()
    )
    assert reason_counts == [("already_stored", 3), ("unresolved_commune", 1)]


@pytest.mark.parametrize("stage", ["extract_pois", "wide"])
def test_snapshot_write_failure_aborts_run_without_commit(
    spark, tmp_path, file_sources, stage
):
    (tmp_path / "output" / "snapshots").mkdir(parents=True)
    (tmp_path / "output" / "snapshots" / stage).write_text(
        "a file where a folder belongs"
    )
    with pytest.raises(Exception, match=f"snapshots/{stage}"):
        etl.run_full_etl(spark, None, str(tmp_path / "output"), locations=file_sources)
    assert Workspace(spark, None, str(tmp_path / "output")).store.version == 0


def test_snapshots_are_written_as_gzipped_csv_with_header(
    spark, tmp_path, file_sources
):
    etl.run_full_etl(spark, None, str(tmp_path / "output"), locations=file_sources)
    workspace = Workspace(spark, None, str(tmp_path / "output"))
    for stage in [
        "wide",
        *(f"{step}_{name}" for step in ("extract", "clean") for name in stages.SOURCES),
    ]:
        snapshot, files = workspace.snapshot(stage), (
            tmp_path / "output" / "snapshots" / stage
        ).glob("*/part-*")
        headers = {
            gzip.decompress(file.read_bytes()).decode().partition("\n")[0]
            for file in files
        }
        assert headers == {",".join(snapshot.read().columns)}
        assert len(collect_sorted_rows(snapshot.read())) == snapshot.n_rows > 0


def test_corrupt_source_falls_back_to_empty_extract(spark, tmp_path, file_sources):
    (tmp_path / "pois.parquet").write_text("corrupted on purpose for the test")
    locations = replace(file_sources, pois=str(tmp_path / "pois.parquet"))
    output_dir = str(tmp_path / "output")
    assert collect_sorted_rows(
        etl.run_full_etl(spark, None, output_dir, locations=locations), "nom_site"
    ) == [("Voile",)]
    assert (
        Workspace(spark, None, output_dir).last_report("extracts_used")["pois"]
        == "empty"
    )


def test_small_incremental_load_does_not_shuffle_or_rewrite_existing_sites(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    load.create_catalog(spark, data_dir, str(tmp_path))
    workspace = Workspace(spark, data_dir, str(tmp_path))
    wide_df = materialize(create_wide_df(spark, {}))
    files_before = set(workspace.catalog["sites"].inputFiles())
    hash_matches_df = loading._find_sites_with_matching_hash(workspace.catalog, wide_df)
    assert (
        "hashpartitioning"
        not in hash_matches_df._jdf.queryExecution().executedPlan().toString()
        and hash_matches_df.isEmpty()
    )
    stages.load_catalog(workspace, wide_df)
    files_after = set(workspace.catalog["sites"].inputFiles())
    assert files_before < files_after and collect_sorted_rows(
        spark.read.parquet(*files_after - files_before), "nom_site"
    ) == [("Phare",)]


def test_load_catalog_is_idempotent(spark, awkward_dir, tmp_path):
    first_load_df = load.load_catalog(spark, awkward_dir, str(tmp_path))
    second_load_df = load.load_catalog(
        spark, awkward_dir, str(tmp_path), from_snapshots=True
    )
    assert first_load_df.filter("table_name = 'sites' AND n_inserted > 0").count() == 1
    assert_rows(
        second_load_df,
        [
            (name, row_count, 0, 0, row_count)
            for name, row_count in collect_sorted_rows(
                first_load_df, "table_name", "n_after"
            )
        ],
    )


@pytest.mark.parametrize("job", [clean.merge_sources, load.load_catalog])
def test_missing_snapshot_raises_error(spark, awkward_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, awkward_dir, str(tmp_path), DEFAULT_RUN_TIME, from_snapshots=True)


def test_create_catalog_rerun_only_restores_missing_roles(spark, awkward_dir, tmp_path):
    row_counts = collect_sorted_rows(
        load.create_catalog(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(load.create_catalog(spark, awkward_dir, str(tmp_path)))
        == row_counts
    )
    store = Workspace(spark, None, str(tmp_path)).store
    assert store.tables.folder.version == 1

    store.commit({"roles": store.current["roles"].filter(F.col("role_id") != 3)})
    assert (
        collect_sorted_rows(load.create_catalog(spark, awkward_dir, str(tmp_path)))
        == row_counts
    )


def test_gazetteer_is_staged_and_extracted_via_jdbc(spark, tmp_path):
    # Derby runs embedded in the test JVM, so no database server is needed.
    url = "jdbc:derby:memory:staging;create=true"
    data_dir = write_inputs(tmp_path / "data", gazetteer=GAZETTEER)
    output_dir = str(tmp_path / "output")
    ingest.stage_gazetteer(spark, data_dir, output_dir, jdbc_url=url)
    extracted_df = ingest.extract_gazetteer(spark, data_dir, output_dir, jdbc_url=url)
    assert_rows(
        extracted_df,
        [("29019", "Brest", "29", "Finistère", 0), ("01001", "", "01", "Ain", 1)],
    )
    rejects_df = (
        Workspace(spark, data_dir, output_dir).rejects("stage_gazetteer").read()
    )
    assert collect_sorted_rows(rejects_df, "row_pos", "reason") == [
        (2, "department_name_taken")
    ]


def test_extra_fields_and_missing_header_columns_are_reported(
    spark, awkward_dir, tmp_path
):
    ingest.extract_activities(spark, awkward_dir, str(tmp_path))
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        workspace.rejects("activity_headers").read(), "file_name", "missing_columns"
    ) == [
        ("no_codes.csv", ["point_geo"]),
    ]
    quarantined_lines = collect_column(
        workspace.rejects("extract_activities").read(), "line_text", "line_no"
    )
    assert (
        len(quarantined_lines)
        == workspace.last_report("extract_activities")["n_quarantined"]
        > 0
    )
    assert all(line.endswith((";web;", ";extra")) for line in quarantined_lines)


def test_failed_fetch_does_not_overwrite_valid_snapshot(spark, tmp_path):
    def run_extract(run_name, *fetches):
        data_dir = write_inputs(tmp_path / run_name, web_fetches=fetches)
        return collect_column(
            ingest.extract_with_fallback(spark, data_dir, str(tmp_path / "output")),
            "used",
            "url",
        )

    def make_labels_fetch(fetch_id, url, code):
        return make_fetch_row(
            fetch_id, "labels", f'{{"results": [{{"code_insee": "{code}"}}]}}', url
        )

    assert run_extract(
        "monday", make_labels_fetch(1, "a", "old a"), make_labels_fetch(2, "b", "old b")
    ) == ["live", "live"]
    assert run_extract(
        "tuesday",
        make_fetch_row(3, "labels", "", "a", 503),
        make_labels_fetch(4, "b", "new b"),
    ) == ["empty", "live"]
    workspace = Workspace(spark, None, str(tmp_path / "output"))
    assert collect_column(
        workspace.snapshot("current_labels").read(), "code_insee", "url"
    ) == ["old a", "new b"]
    assert "nom_breton" in workspace.snapshot("current_translations").read().columns
