"""Tests for numbering and sampling the synthetic population."""

import math
from collections import Counter

import pytest

from milepost.plans import ingest, tracing
from tests.support import (
    assert_same_rows,
    query,
    read_rows,
    collect_tuples,
    write_tables,
)


def expected_person_numbers(root):
    return query(
        root,
        "SELECT scenario, row_number() OVER (PARTITION BY scenario) FROM synthetic_persons",
    )


def test_decode_persons_resolves_region_names_and_assigns_unique_numbers(spark, root):
    decoded_df = ingest.decode_persons(spark, root)
    sql = """SELECT scenario, person_id, council_name, sa22018__1, student_status, labour_force_status
    FROM synthetic_persons LEFT JOIN council_codes ON council_code = regional_council_simplified
    LEFT JOIN zones ON sa22018_v1 = sa2"""
    assert_same_rows(collect_tuples(decoded_df.drop("person_no")), query(root, sql))
    assert_same_rows(
        collect_tuples(decoded_df.select("scenario", "person_no")),
        expected_person_numbers(root),
    )


def test_assigns_numbers_to_persons_without_unique_id(spark, root):
    numbers_df = tracing.person_numbers(spark, root).select("scenario", "person_no")
    assert_same_rows(collect_tuples(numbers_df), expected_person_numbers(root))


def test_samples_ten_percent_of_households_per_zone_with_all_members(
    spark, root, tmp_path
):
    sql = "SELECT DISTINCT scenario, sa2, household_id FROM synthetic_households WHERE household_id IS NOT NULL"
    household_keys = query(root, sql)
    strata = Counter(key[:2] for key in household_keys)
    members = Counter(
        query(root, "SELECT scenario, household_id FROM synthetic_persons")
    )
    sample = ingest.household_sample(spark, root, folder=str(tmp_path)).collect()

    quotas = Counter(row[:2] for row in sample)
    assert quotas == {stratum: math.ceil(size / 10) for stratum, size in strata.items()}
    assert len({row[:3] for row in sample} & set(household_keys)) == len(sample)
    for row in sample:
        assert (row.weight, row.members) == (
            strata[row[:2]] / quotas[row[:2]],
            members[row.scenario, row.household_id],
        )
    for scenario, size in Counter(row.scenario for row in sample).items():
        estimate = sum(
            row.weight * row.members for row in sample if row.scenario == scenario
        )
        population = sum(
            members[key[::2]] for key in household_keys if key[0] == scenario
        )
        assert estimate == pytest.approx(population, rel=4 / math.sqrt(size))

    households, persons = (
        read_rows(tmp_path, name)
        for name in ("synthetic_households", "synthetic_persons")
    )
    assert {
        (row["scenario"], row["sa2"], row["household_id"], row["weight"])
        for row in households
    } == {row[:4] for row in sample}
    assert Counter((row["scenario"], row["household_id"]) for row in persons) == {
        (row.scenario, row.household_id): row.members for row in sample if row.members
    }


def test_sample_depends_on_seed_but_not_row_order(spark, sample_root, tmp_path):
    reversed_root = write_tables(
        tmp_path,
        5,
        synthetic_households=read_rows(sample_root, "synthetic_households")[::-1],
    )

    def sample_keys(root, seed):
        return {
            row[:3] for row in ingest.household_sample(spark, root, seed=seed).collect()
        }

    assert (
        sample_keys(sample_root, 0)
        == sample_keys(reversed_root, 0)
        != sample_keys(reversed_root, 1)
    )
