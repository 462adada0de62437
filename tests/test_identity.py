"""Test duplicate candidates against brute force, and entity resolution against injected duplicates."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from cupel.identity.matching import fit_match_model
from cupel.identity.queries import (
    customer_duplicate_candidates,
    customer_entity_resolution,
)
from cupel.identity.resolution import resolve_customers
from cupel.sources.extracts import TODAY, read_extracts
from tests.support import (
    to_multiset,
    edit_distance,
    read_table,
    run_reference_sql,
    write_extracts,
)


def test_duplicate_candidates_match_brute_force(spark, extracts):
    birthdates_by_key = defaultdict(set)
    for key, birthdate in run_reference_sql(
        extracts, "silver_demographics", "cid, bdate"
    ):
        if key is not None and birthdate:
            birthdates_by_key[key].add(birthdate)
    customers = sorted(
        (id_, birthdates_by_key[key], first_name.lower(), last_name.lower())
        for id_, key, first_name, last_name, *_ in run_reference_sql(
            extracts, "silver_customers"
        )
        if first_name and last_name
    )
    expected = []
    for a, b in combinations(customers, 2):
        if a[1] & b[1]:
            min_distance, max_distance = sorted(map(edit_distance, a[2:], b[2:]))
            if min_distance == 0 and max_distance <= 2:
                expected.append((a[0], b[0], max_distance))
    assert expected and to_multiset(
        customer_duplicate_candidates(spark, extracts)
    ) == to_multiset(expected)


def test_merges_injected_duplicates_without_false_matches(spark, tmp_path):
    """The customer records are synthetic."""
    rng = random.Random(10)
    names = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(150)]
    crm_rows, demographic_rows, location_rows = [], [], []

    def add_customer(
        id_,
        key,
        first_name,
        last_name,
        birthdate,
        create_date=date(2020, 1, 1),
        erp_key=None,
    ):
        crm_rows.append(
            (id_, key, first_name, last_name, "S", "MF"[birthdate.day % 2], create_date)
        )
        if erp_key != "":
            demographic_rows.append((erp_key or f"NAS{key}", birthdate, None))
            location_rows.append(
                (erp_key or key, ["US", "DE", "France"][birthdate.day % 3])
            )

    customers = [
        (*rng.choices(names, k=2), date(1950, 1, 1) + timedelta(rng.randrange(18_000)))
        for _ in range(1_500)
    ]
    for id_, customer in enumerate(customers):
        add_customer(id_, f"K{id_}", *customer)
    for id_, (first_name, last_name, birthdate) in enumerate(customers[:60]):
        add_customer(
            5_000 + id_,
            f"K{5_000 + id_}",
            first_name.upper(),
            last_name[1:],
            birthdate,
            date(2022, 1, 1),
            f" nasNASk_{5_000 + id_}",
        )
    for id_, (first_name, last_name, birthdate) in enumerate(
        customers[60:80], start=60
    ):
        add_customer(
            5_000 + id_, f"k{id_} ", first_name + "x", last_name, birthdate, erp_key=""
        )
    for id_, (first_name, _, birthdate) in enumerate(customers[80:120], start=80):
        add_customer(
            5_000 + id_, f"K{id_}", first_name, "Somebody-Else", birthdate, erp_key=""
        )
    for id_, (first_name, last_name, birthdate) in enumerate(
        customers[120:150], start=120
    ):
        add_customer(None, f"K{id_}", first_name, last_name, birthdate, erp_key="")
    for id_, (first_name, last_name, birthdate) in enumerate(
        customers[150:190], start=150
    ):
        add_customer(
            id_,
            f"FORMER-{id_}-{id_}",
            first_name,
            last_name,
            birthdate,
            date(2019, 1, 1),
        )
    for id_, (_, _, birthdate) in enumerate(customers[190:230], start=190):
        demographic_rows.append((f"NASK{id_}Q", birthdate, None))
    for id_ in range(230, 330):
        demographic_rows.append((f"NASK{id_}Z", date(1930, 1, 1) + timedelta(id_), "F"))
    for id_ in range(6_000, 6_020):
        add_customer(
            id_,
            None,
            names[id_ % 150],
            "Keyless",
            date(1940, 1, 1) + timedelta(id_),
            erp_key=f"CU00{id_}",
        )
    location_rows += [("X-1", "Japan"), (None, "Peru"), (None, "Peru")]

    folder = write_extracts(
        tmp_path,
        crm_cust_info=crm_rows,
        erp_cust_az12=demographic_rows,
        erp_loc_a101=location_rows,
    )
    resolution = resolve_customers(read_extracts(spark, folder), TODAY)
    masters = {row.master_id: row for row in resolution.masters.collect()}
    assignments = [
        (row, masters[row.master_id].customer_id)
        for row in resolution.crosswalk.collect()
    ]

    # Precision and recall are both 1 for customers with a second ID, null IDs, and outdated, mistyped or missing keys.
    merged_ids = {
        row.customer_id: resolved_id
        for row, resolved_id in assignments
        if row.customer_id not in (None, resolved_id)
    }
    assert merged_ids == {5_000 + id_: id_ for id_ in range(80)}
    null_id_matches = {
        row.key: resolved_id
        for row, resolved_id in assignments
        if row.source == "crm_cust_info" and row.customer_id is None
    }
    assert null_id_matches == {f"K{id_}": id_ for id_ in range(120, 150)}
    erp_matches = {
        row.key: resolved_id
        for row, resolved_id in assignments
        if row.source != "crm_cust_info" and resolved_id is not None
    }
    nonstandard_key_matches = {
        key: resolved_id
        for key, resolved_id in erp_matches.items()
        if not key[1:].isdigit()
    }
    expected_null_key_matches = {f"CU00{id_}": id_ for id_ in range(6_000, 6_020)}
    assert nonstandard_key_matches == expected_null_key_matches | {
        f"FORMER{id_}{id_}" if id_ < 190 else f"K{id_}Q": id_ for id_ in range(150, 230)
    }

    (merged_master,) = (
        master for master in masters.values() if master.customer_id == 0
    )
    assert (merged_master.last_name, merged_master.birthdate) == (
        customers[0][1][1:],
        customers[0][2],
    )
    assert (merged_master.crm_ids, merged_master.erp_records) == (2, 4)
    erp_only_locations = [
        (row.customer_number, row.country)
        for row in masters.values()
        if row.country and not row.crm_records
    ]
    assert to_multiset(erp_only_locations) == to_multiset(
        [("X1", "Japan"), (None, "Peru"), (None, "Peru")]
    )


def test_every_record_belongs_to_exactly_one_master(spark, extracts):
    masters = customer_entity_resolution(spark, extracts).collect()
    assert len({master.master_id for master in masters} - {None}) == len(masters)
    assert sum(master.crm_ids for master in masters) == len(
        run_reference_sql(extracts, "silver_customers")
    )
    crm_count, *erp_counts = (
        len(read_table(extracts, name))
        for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
    )
    assert sum(master.crm_records for master in masters) == crm_count
    assert sum(master.erp_records for master in masters) == sum(erp_counts)


@pytest.mark.parametrize("people", [30_000, 30_000_000])
def test_match_probability_stays_high_only_for_rare_names_as_population_grows(people):
    """Both pair types agree on one of 20,000 birthdates. Five people have the rare name and 1% have the common one."""
    rare_pattern = (1, 1, round(math.log(20_000 * people / 5)))
    common_pattern = (1, 1, round(math.log(20_000 * 100)))
    candidate_counts = {rare_pattern: people // 100, common_pattern: people // 100}
    model = fit_match_model(
        {"name": 2, "birthdate": 2}, candidate_counts, people**2 / 2
    )
    assert model.probability_of(rare_pattern) > 0.98
    assert (model.probability_of(common_pattern) < 0.01) == (people > 1_000_000)
