"""Collection rules: which rule wins, and matching by the pattern index against plain matching."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from tidewatch.operators.catalog import apply_collection_rules

ASSETS = "asset_id long, warehouse_id string, project string, dataset string, table_name string"
OBJECTS = "object_id long, kind string, name string, payload string, is_deleted boolean, updated_at timestamp"


def rule(number, name, otype="table", match="exact_match", effect=None, project=None, dataset=None, warehouse="w"):
    payload = {"resource_id": warehouse, "target_object_type": otype, "match_type": match, "project": project,
               "dataset": dataset, "effect": effect}
    return number, "blocklist", name, json.dumps(payload), False, dt.datetime(2026, 1, 1)


@pytest.fixture
def decide(spark):
    def run(assets, rules):
        found = apply_collection_rules(spark.createDataFrame(assets, ASSETS), spark.createDataFrame(rules, OBJECTS))
        return {r.asset_id: (r.collected, r.rule_name) for r in found.collect()}
    return run


def test_smallest_name_wins_a_tie_and_blank_scope_is_not_given(decide):
    assets = [(1, "w", "p", "d", "t"), (2, "w", "p", "d", "u")]
    rules = [rule(1, "b:t"), rule(2, "a:t"), rule(3, "0:t", effect="allow"), rule(4, "x:u", project=" ", dataset=""),
             rule(5, "y:d", "dataset", effect="allow"), rule(6, "no pattern")]
    assert decide(assets, rules) == {1: (False, "a:t"), 2: (False, "x:u")}


def test_index_finds_what_plain_matching_finds(decide):
    rng = random.Random(6)
    text = lambda low, high: "".join(rng.choices("ab_%", k=rng.randint(low, high)))
    assets = [(i, rng.choice("vw"), text(1, 2), text(1, 3), text(1, 7)) for i in range(300)]
    rules = []
    for i in range(150):
        pattern = "*".join(text(0, 4) for _ in range(rng.randint(1, 4))) or "*"
        rules.append(rule(i, f"{i}:{pattern}", rng.choice(["project", "dataset", "schema", "table", "view", "other"]),
                          rng.choice(["exact_match", "wildcard"]), rng.choice(["allow", "block", "", None]),
                          rng.choice([None, "", "a", "b"]), rng.choice([None, " ", "a"]), rng.choice("vw")))
    level = {"project": 1, "dataset": 2, "schema": 2, "table": 3, "view": 3}
    expected = {}
    for i, warehouse, *names in assets:
        covering = []
        for _, _, name, payload, *_ in rules:
            p, pattern = json.loads(payload), name.split(":", 1)[1]
            at = level.get(p["target_object_type"])
            if p["resource_id"] != warehouse or not at or not pattern:
                continue
            wild = ".*".join(map(re.escape, pattern.split("*")))
            fits = re.fullmatch(wild, names[at - 1]) if p["match_type"] == "wildcard" else pattern == names[at - 1]
            given = [(p["project"], names[0], 2), (p["dataset"], names[1], 3)]
            if fits and all(at < least or not (want or "").strip() or want == have for want, have, least in given):
                covering.append((-at, p["effect"] == "allow", name))
        expected[i] = (min(covering)[1], min(covering)[2]) if covering else (True, None)
    assert decide(assets, rules) == expected
    assert decide(assets, rules[:0] or [rule(1, "x")]) == {a[0]: (True, None) for a in assets}
