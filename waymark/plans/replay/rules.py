"""Validation rules for each kind of write request, and the facts it updates when accepted.

=============  ==========  ===================================================================
subject        key         fact
=============  ==========  ===================================================================
table name     row id      columns used by the rules, plus request stamps; false if deleted
role_name      name        total: number of roles with this name
username       username    total: number of accounts with this username
n_members      role id     total: number of accounts with this role
n_sites        commune id  total: number of sites in this commune
n_itineraries  user id     total: number of stored or new itineraries under this original id
n_new          table       total: number of ids allocated so far
id_base        table       peak: base id that new ids are offset from
=============  ==========  ===================================================================

A new id is the base plus a running count, so groups of requests can accumulate their counts independently.
Because an account's id can change, other rows reference it by its ``origins``: its original id, plus any id that
was a dangling reference in stored itineraries until the account was rekeyed to it.
"""

import sys
from collections import defaultdict
from types import NoneType
from typing import Any

from pyspark import cloudpickle

from waymark.operators.folding import Facts

# Serialize this module with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For each table, map the columns whose values are counted to the fact subject that holds the count.
COUNTED_COLUMNS = {
    "roles": {"nom_role": "role_name"},
    "accounts": {"username": "username", "role_id": "n_members"},
    "communes": {},
    "sites": {"commune_id": "n_sites"},
    "itineraries": {"createur_id": "n_itineraries"},
}


class _RequestRejectedError(Exception):
    pass


def _require(condition: object, reason: str) -> None:
    if not condition:
        raise _RequestRejectedError(reason)


class _RequestEvaluator:
    """Evaluate a single request against the current facts. Each public method handles one request kind."""

    def __init__(self, facts: Facts, request: dict[str, Any]):
        self.facts = facts
        self.given = defaultdict(NoneType, request)
        self.table, self.row_id = self.given["table"], self.given["row_id"]
        self.outcome: dict[str, Any] = {
            "kind": self.given["kind"],
            "status": "applied",
            "superseded": [],
        }

    def _find(
        self, table: str, key: int | None, reason: str = "not_found"
    ) -> dict[str, Any]:
        row = self.facts.get(table, key)
        if not isinstance(row, dict):
            raise _RequestRejectedError(reason)
        if table == "accounts":
            self.outcome["account"] = row["origins"][0]
        return row

    def _count(self, row: dict[str, Any], delta: int) -> None:
        for column, subject in COUNTED_COLUMNS[self.table].items():
            if column in row:
                self.facts.add(subject, row[column], delta)

    def _insert(self, **row: Any) -> None:
        self.facts.add("n_new", self.table, 1)
        new_id = self.outcome["new_id"] = self.facts.peak(
            "id_base", self.table
        ) + self.facts.total("n_new", self.table)
        if self.table == "accounts":
            row["origins"], self.outcome["account"] = [new_id], new_id
        self.facts.put(self.table, new_id, row)
        self._count(row, 1)

    def _remove(self, row: dict[str, Any], reference_count: int = 0) -> None:
        _require(reference_count <= 0, "blocked")
        self.facts.put(self.table, self.row_id, False)
        self._count(row, -1)

    def _is_newer(self, stamp: dict[str, Any]) -> bool:
        order_field = (
            "request_id" if stamp["log"] == self.given["log"] else "requested_at"
        )
        return stamp[order_field] > self.given[order_field]

    def _target(self) -> dict[str, Any]:
        """Return the target row, rejecting the request if the row is missing or the patch is empty."""
        row = self._find(self.table, self.row_id)
        _require(self.given["fields"] != [], "empty_patch")
        return row

    def _patch(
        self,
        row: dict[str, Any],
        unique_column: str | None = None,
        reason: str = "taken",
    ) -> None:
        """Update the provided fields, skipping those set by a newer request in an earlier run."""
        patch_fields = self.given["fields"]
        stamps = row.get("set_by")
        updates = {}
        superseded = (
            [
                field
                for field in patch_fields
                if field in stamps and self._is_newer(stamps[field])
            ]
            if stamps
            else []
        )
        for field in COUNTED_COLUMNS[self.table]:
            if (
                field in patch_fields
                and field not in superseded
                and self.given[field] != row.get(field)
            ):
                updates[field] = self.given[field]
        _require(unique_column not in updates or self._is_free(unique_column), reason)
        self.outcome["superseded"] = superseded
        if updates:
            self.facts.put(self.table, self.row_id, row | updates)
            self._count(
                {
                    field: old_value
                    for field, old_value in row.items()
                    if field in updates
                },
                -1,
            )
            self._count(updates, 1)

    def _is_free(self, column: str) -> bool:
        return (
            self.facts.total(COUNTED_COLUMNS[self.table][column], self.given[column])
            <= 0
        )

    def _check_valid(self) -> None:
        _require(not self.given["is_invalid"], "invalid")

    def _check_parent(self, table: str, foreign_key: str, reason: str) -> None:
        if self.given[foreign_key] is not None:
            self._find(table, self.given[foreign_key], reason)

    def register(self) -> None:
        self._check_valid()
        self._check_parent("roles", "role_id", "unknown_role")
        self.create_user()

    def create_user(self) -> None:
        self._check_valid()
        _require(self._is_free("username"), "taken")
        self._check_parent("roles", "role_id", "unknown_role")
        self._insert(username=self.given["username"], role_id=self.given["role_id"])

    def update_user(self) -> None:
        account = self._target()
        self._check_parent("roles", "role_id", "unknown_role")
        self._patch(account, "username")

    def anonymize_user(self) -> None:
        self._patch(self._target(), "username", "collision")

    def set_account_state(self) -> None:
        account = self._target()
        self._check_valid()
        self._patch(account)

    def erase_user(self) -> None:
        account = self._target()
        self._remove(
            account,
            sum(
                self.facts.total("n_itineraries", origin_id)
                for origin_id in account["origins"]
            ),
        )

    def rekey_user(self) -> None:
        account, new_id = self._target(), self.given["new_user_id"]
        self._check_valid()
        existing_account = self.facts.get("accounts", new_id)
        _require(not existing_account, "taken")
        self.outcome["is_first_holder"] = existing_account is None
        if existing_account is None and self.facts.total("n_itineraries", new_id) > 0:
            account = account | {"origins": [*account["origins"], new_id]}
        self.facts.put("accounts", self.row_id, False)
        self.facts.put(
            "accounts",
            new_id,
            account,
            [("n_itineraries", origin_id) for origin_id in account["origins"]],
        )
        self.facts.raise_to(
            "id_base", "accounts", new_id - self.facts.total("n_new", "accounts")
        )

    def create_role(self) -> None:
        self._check_valid()
        _require(self._is_free("nom_role"), "taken")
        self._insert(nom_role=self.given["nom_role"])

    def update_role(self) -> None:
        role = self._find("roles", self.row_id)
        self.outcome["old_nom_role"] = role["nom_role"]
        self._check_valid()
        self._patch(role, "nom_role")

    def delete_role(self) -> None:
        self._remove(self._target(), self.facts.total("n_members", self.row_id))

    def delete_commune(self) -> None:
        self._remove(self._target(), self.facts.total("n_sites", self.row_id))

    def create_site(self) -> None:
        self._check_valid()
        self._check_parent("communes", "commune_id", "unknown_commune")
        self._check_parent("accounts", "user_id", "unknown_provider")
        self._insert(commune_id=self.given["commune_id"])

    def update_site(self) -> None:
        site = self._target()
        self._check_parent("communes", "commune_id", "unknown_commune")
        self._patch(site)

    def create_itinerary(self) -> None:
        self._check_valid()
        self._check_parent("accounts", "user_id", "unknown_creator")
        site_ids = self.given["stop_sites"] or []
        for site_id in site_ids:
            self._find("sites", site_id, "unknown_site")
        _require(len(set(site_ids)) == len(site_ids), "repeated_site")
        self._insert(createur_id=self.outcome["account"])

    def update_itinerary(self) -> None:
        self._patch(self._target())

    def delete_itinerary(self) -> None:
        self._remove(self._target())

    delete_user, delete_site = update_itinerary, delete_itinerary


def decide_request(facts: Facts, request: dict[str, Any]) -> dict[str, Any]:
    """Evaluate a request and return its outcome, updating ``facts`` unless the request is rejected."""
    evaluator = _RequestEvaluator(facts, request)
    try:
        getattr(evaluator, request["kind"])()
    except _RequestRejectedError as exc:
        evaluator.outcome["status"] = str(exc)
    return evaluator.outcome
