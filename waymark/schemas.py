"""Schemas for the feeds, request logs and catalog tables, plus the catalog's constraints."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Field-level provenance: identifies the request that set a field's value.
REQUEST_STAMP_SCHEMA = struct_of(log=STRING, request_id=LONG, requested_at=TIMESTAMP)


def set_by(field: str) -> str:
    """Return the name of a field's request stamp column (see ``REQUEST_STAMP_SCHEMA``)."""
    return f"{field}_set_by"


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from ``column`` to the primary key of the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A catalog table's schema and constraints.

    The first column is a surrogate primary key. Requests can update the ``patchable`` columns.
    """

    schema: StructType
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    patchable: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def search_columns(self) -> list[str]:
        """Secondary lookup columns: single-column unique keys and foreign keys."""
        return [columns[0] for columns in self.unique if len(columns) == 1] + [
            fk.column for fk in self.foreign_keys
        ]

    @property
    def stored_schema(self) -> StructType:
        """The table schema, followed by a request stamp column for each patchable field."""
        return StructType(
            [
                *self.schema,
                *(
                    StructField(set_by(field), REQUEST_STAMP_SCHEMA)
                    for field in self.patchable
                ),
            ]
        )


_NAME_REVIEW_SCHEMA = struct_of(
    row_pos=LONG, in_name=ArrayType(STRING), in_description=ArrayType(STRING)
)

SOURCE_SCHEMAS = {
    "poi_feed": struct_of(
        row_pos=LONG,
        nom_du_poi=STRING,
        categories_de_poi=STRING,
        description=STRING,
        latitude=STRING,
        longitude=STRING,
        code_postal_et_commune=STRING,
        date_de_mise_a_jour=STRING,
    ),
    "activity_feed": struct_of(
        row_pos=LONG,
        updated_at=STRING,
        nom_site=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        code_insee=STRING,
        nom_commune=STRING,
        act_sport=STRING,
        act_cult=STRING,
        description=STRING,
        point_geo=STRING,
    ),
    "activity_lines": struct_of(
        line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
    ),
    "gazetteer": struct_of(
        row_pos=LONG,
        code_department=STRING,
        nom_department=STRING,
        code_insee=STRING,
        nom_commune=STRING,
    ),
    "web_fetches": struct_of(
        fetch_id=LONG,
        feed=STRING,
        url=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "api_requests": struct_of(
        request_id=LONG,
        requested_at=TIMESTAMP,
        kind=STRING,
        user_id=LONG,
        site_id=LONG,
        parcours_id=LONG,
        commune_id=LONG,
        role_id=LONG,
        new_user_id=LONG,
        username=STRING,
        password_hash=STRING,
        nom=STRING,
        description=STRING,
        est_activite=BOOLEAN,
        est_lieu=BOOLEAN,
        latitude=DOUBLE,
        longitude=DOUBLE,
        stops=ArrayType(struct_of(site_id=LONG, ordre_visite=LONG)),
    ),
    "poi_name_reviews": _NAME_REVIEW_SCHEMA,
    "activity_name_reviews": _NAME_REVIEW_SCHEMA,
}
SOURCE_SCHEMAS["admin_requests"] = StructType(
    [
        *SOURCE_SCHEMAS["api_requests"],
        *struct_of(
            nom_role=STRING,
            anonymized=BOOLEAN,
            deleted_at=TIMESTAMP,
            set_fields=ArrayType(STRING),
        ),
    ]
)

POI_DOCUMENT_SCHEMA = struct_of(
    row_pos=LONG,
    nom_site=STRING,
    type_site=STRING,
    description=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    code_postal_et_nom_commune=STRING,
    updated_at=STRING,
)

_AUDIT_COLUMNS = {
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
    "deleted_at": TIMESTAMP,
}

# Tables are listed in dependency order: parents before children.
CATALOG = {
    "roles": Table(
        struct_of(role_id=LONG, nom_role=STRING),
        required=("nom_role",),
        unique=(("nom_role",),),
        patchable=("nom_role",),
    ),
    "departments": Table(
        struct_of(
            department_id=LONG, nom_department=STRING, nom_department_breton=STRING
        ),
        required=("nom_department",),
        unique=(("nom_department",),),
    ),
    "communes": Table(
        struct_of(
            commune_id=LONG,
            nom_commune=STRING,
            nom_commune_breton=STRING,
            code_insee=STRING,
            label_cite_caractere=BOOLEAN,
            department_id=LONG,
        ),
        required=("nom_commune", "department_id"),
        unique=(("code_insee",),),
        foreign_keys=(ForeignKey("department_id", "departments"),),
    ),
    "accounts": Table(
        struct_of(
            user_id=LONG,
            username=STRING,
            password_hash=STRING,
            role_id=LONG,
            anonymized=BOOLEAN,
            **_AUDIT_COLUMNS,
        ),
        required=("username", "password_hash", "role_id"),
        unique=(("username",),),
        foreign_keys=(ForeignKey("role_id", "roles"),),
        patchable=("username", "role_id", "password_hash", "anonymized", "deleted_at"),
    ),
    "sites": Table(
        struct_of(
            site_id=LONG,
            nom_site=STRING,
            est_activite=BOOLEAN,
            est_lieu=BOOLEAN,
            description=STRING,
            latitude=DOUBLE,
            longitude=DOUBLE,
            commune_id=LONG,
            prestataire_id=LONG,
            anonymized=BOOLEAN,
            **_AUDIT_COLUMNS,
        ),
        required=("nom_site", "commune_id"),
        foreign_keys=(
            ForeignKey("commune_id", "communes"),
            ForeignKey("prestataire_id", "accounts"),
        ),
        patchable=(
            "nom_site",
            "description",
            "commune_id",
            "est_activite",
            "est_lieu",
            "latitude",
            "longitude",
        ),
    ),
    "itineraries": Table(
        struct_of(
            parcours_id=LONG, nom_parcours=STRING, createur_id=LONG, **_AUDIT_COLUMNS
        ),
        required=("nom_parcours", "createur_id"),
        foreign_keys=(ForeignKey("createur_id", "accounts"),),
        patchable=("nom_parcours",),
    ),
    "itinerary_stops": Table(
        struct_of(
            parcours_site_id=LONG, parcours_id=LONG, site_id=LONG, ordre_visite=LONG
        ),
        required=("parcours_id", "site_id"),
        unique=(("parcours_id", "site_id"),),
        foreign_keys=(
            ForeignKey("parcours_id", "itineraries"),
            ForeignKey("site_id", "sites"),
        ),
    ),
}


def schema_of(name: str) -> StructType:
    """Return the schema of a source or catalog table."""
    return SOURCE_SCHEMAS[name] if name in SOURCE_SCHEMAS else CATALOG[name].schema
