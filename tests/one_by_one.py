"""Reference implementation of log replay that applies write requests sequentially to in-memory dictionaries."""

from waymark.presets import SEED_ROLES
from waymark.schemas import CATALOG

SITE_ARGUMENTS = [
    "nom",
    "description",
    "commune_id",
    "est_activite",
    "est_lieu",
    "latitude",
    "longitude",
]


class RequestRejectedError(Exception):
    pass


def require(condition, reason):
    if not condition:
        raise RequestRejectedError(reason)


class SequentialReplayer:
    def __init__(self, tables, now):
        self.now = now
        self.tables = {
            name: {
                row[0]: dict(zip(table.schema.names, row))
                for row in {"roles": SEED_ROLES, **tables}[name]
            }
            for name, table in CATALOG.items()
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }

    def rows(self, name):
        return [
            tuple(row.get(column) for column in CATALOG[name].schema.names)
            for row in self.tables[name].values()
        ]

    def apply(self, request):
        """Apply a request and return its status: "applied" or the rejection reason."""
        self.request = request
        try:
            getattr(self, request["kind"])(request.get)
        except RequestRejectedError as error:
            return str(error)
        return "applied"

    def end_run(self):
        """Commit this run's field versions so that older requests in later runs cannot overwrite those fields."""
        for row in (row for rows in self.tables.values() for row in rows.values()):
            row["set_by"] = row.get("set_by", {}) | row.pop("just_set_by", {})

    def _fresh(self, row, values):
        def is_newer(other):
            order_key = (
                "request_id"
                if other.get("log") == self.request.get("log")
                else "requested_at"
            )
            return other[order_key] > self.request[order_key]

        return {
            name: values[name]
            for name in values
            if not is_newer(row.get("set_by", {}).get(name, self.request))
        }

    def _set(self, row, values, **timestamps):
        updates = self._fresh(row, values)
        row.update(updates, **timestamps)
        row.setdefault("just_set_by", {}).update(dict.fromkeys(updates, self.request))

    def _find(self, name, key, reason="not_found"):
        require(key in self.tables[name], reason)
        return self.tables[name][key]

    def _where(self, name, column, value):
        return [row for row in self.tables[name].values() if row.get(column) == value]

    def _insert(self, name, **values):
        key = self.last_ids[name] = self.last_ids[name] + 1
        defaults = {
            CATALOG[name].key: key,
            "anonymized": False,
            "created_at": self.now,
            "updated_at": self.now,
        }
        self.tables[name][key] = defaults | values
        return key

    def _delete(self, name, key, referencing_rows=()):
        self._find(name, key)
        require(not referencing_rows, "blocked")
        del self.tables[name][key]
        for stop in self._where("itinerary_stops", CATALOG[name].key, key):
            del self.tables["itinerary_stops"][stop["parcours_site_id"]]

    def _is_free(self, username, account=None):
        return all(
            row is account for row in self._where("accounts", "username", username)
        )

    def register(self, get_arg):
        require(None not in (get_arg("username"), get_arg("password_hash")), "invalid")
        self._find("roles", 2, "unknown_role")
        require(self._is_free(get_arg("username")), "taken")
        self._insert(
            "accounts",
            username=get_arg("username"),
            password_hash=get_arg("password_hash"),
            role_id=2,
        )

    def create_user(self, get_arg):
        values = {
            name: get_arg(name) for name in ("username", "password_hash", "role_id")
        }
        require(None not in values.values(), "invalid")
        require(self._is_free(get_arg("username")), "taken")
        self._find("roles", get_arg("role_id"), "unknown_role")
        self._insert("accounts", **values)

    def set_account_state(self, get_arg):
        account = self._find("accounts", get_arg("user_id"))
        fields = {"password_hash", "anonymized", "deleted_at"} & set(
            get_arg("set_fields") or []
        )
        require(fields, "empty_patch")
        require(
            "password_hash" not in fields or get_arg("password_hash") is not None,
            "invalid",
        )
        self._set(
            account, {name: get_arg(name) for name in fields}, updated_at=self.now
        )

    def update_user(self, get_arg):
        account = self._find("accounts", get_arg("user_id"))
        values = {
            name: get_arg(name) for name in ("username", "role_id") if get_arg(name)
        }
        require(values, "empty_patch")
        require(
            "role_id" not in values or values["role_id"] in self.tables["roles"],
            "unknown_role",
        )
        require(
            self._is_free(self._fresh(account, values).get("username"), account),
            "taken",
        )
        self._set(account, values, updated_at=self.now)

    def delete_user(self, get_arg):
        self._set(self._find("accounts", get_arg("user_id")), {"deleted_at": self.now})

    def anonymize_user(self, get_arg):
        account = self._find("accounts", get_arg("user_id"))
        pseudonym = f"user_{get_arg('user_id')}"
        values = {"username": pseudonym, "anonymized": True}
        require(
            self._is_free(self._fresh(account, values).get("username"), account),
            "collision",
        )
        self._set(account, values, updated_at=self.now)

    def erase_user(self, get_arg):
        self._delete(
            "accounts",
            get_arg("user_id"),
            self._where("itineraries", "createur_id", get_arg("user_id")),
        )
        for site in self._where("sites", "prestataire_id", get_arg("user_id")):
            site["prestataire_id"] = None

    def rekey_user(self, get_arg):
        old_id = get_arg("user_id")
        new_id = get_arg("new_user_id")
        self._find("accounts", old_id)
        require(new_id is not None, "invalid")
        require(new_id not in self.tables["accounts"], "taken")
        self.tables["accounts"][new_id] = self.tables["accounts"].pop(old_id)
        self.last_ids["accounts"] = max(self.last_ids["accounts"], new_id)
        for name, column in (
            ("accounts", "user_id"),
            ("sites", "prestataire_id"),
            ("itineraries", "createur_id"),
        ):
            for row in self._where(name, column, old_id):
                row[column] = new_id

    def create_role(self, get_arg):
        require(get_arg("nom_role") is not None, "invalid")
        require(not self._where("roles", "nom_role", get_arg("nom_role")), "taken")
        self._insert("roles", nom_role=get_arg("nom_role"))

    def update_role(self, get_arg):
        role = self._find("roles", get_arg("role_id"))
        require(get_arg("nom_role") is not None, "invalid")
        values = self._fresh(role, {"nom_role": get_arg("nom_role")})
        require(
            all(
                row is role
                for row in self._where("roles", "nom_role", values.get("nom_role"))
            ),
            "taken",
        )
        self._set(role, values)

    def delete_role(self, get_arg):
        self._delete(
            "roles",
            get_arg("role_id"),
            self._where("accounts", "role_id", get_arg("role_id")),
        )

    def _site_values(self, get_arg):
        return {
            name.replace("nom", "nom_site"): get_arg(name)
            for name in SITE_ARGUMENTS
            if get_arg(name) is not None
        }

    def create_site(self, get_arg):
        require(None not in (get_arg("nom"), get_arg("commune_id")), "invalid")
        self._find("communes", get_arg("commune_id"), "unknown_commune")
        require(
            get_arg("user_id") in (None, *self.tables["accounts"]), "unknown_provider"
        )
        values = {"est_activite": False, "est_lieu": False} | self._site_values(get_arg)
        self._insert("sites", prestataire_id=get_arg("user_id"), **values)

    def update_site(self, get_arg):
        site = self._find("sites", get_arg("site_id"))
        require(self._site_values(get_arg), "empty_patch")
        require(
            get_arg("commune_id") in (None, *self.tables["communes"]), "unknown_commune"
        )
        self._set(site, self._site_values(get_arg), updated_at=self.now)

    def delete_site(self, get_arg):
        self._delete("sites", get_arg("site_id"))

    def delete_commune(self, get_arg):
        self._delete(
            "communes",
            get_arg("commune_id"),
            self._where("sites", "commune_id", get_arg("commune_id")),
        )

    def create_itinerary(self, get_arg):
        stops = get_arg("stops") or []
        require(None not in (get_arg("nom"), get_arg("user_id"), *stops), "invalid")
        require(all(None not in stop.values() for stop in stops), "invalid")
        self._find("accounts", get_arg("user_id"), "unknown_creator")
        require(
            all(stop["site_id"] in self.tables["sites"] for stop in stops),
            "unknown_site",
        )
        require(len({stop["site_id"] for stop in stops}) == len(stops), "repeated_site")
        itinerary_id = self._insert(
            "itineraries", nom_parcours=get_arg("nom"), createur_id=get_arg("user_id")
        )
        for stop in stops:
            self._insert("itinerary_stops", parcours_id=itinerary_id, **stop)

    def update_itinerary(self, get_arg):
        itinerary = self._find("itineraries", get_arg("parcours_id"))
        require(get_arg("nom") is not None, "empty_patch")
        self._set(itinerary, {"nom_parcours": get_arg("nom")})

    def delete_itinerary(self, get_arg):
        self._delete("itineraries", get_arg("parcours_id"))
