"""Test fuzzy matching and community detection on synthetic data with known ground truth. All people are fictional."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duedesk.operators import joins
from duedesk.plans.linking.people import (
    MATCH_KEYS,
    _build_match_keys,
    fuzzy_member_matching,
    person_records,
)
from duedesk.plans.readership.communities import reading_communities
from duedesk.plans.readership.recommendations import item_recommendations
from duedesk.schemas import APPLICATIONS, ARCHIVE, CATALOGUE, LOANS, MEMBERS
from duedesk.sources.tables import read_table
from tests.rows import application, archived_member, item, loan, member
from tests.support import make_dataframe, rows_of, write_export


def test_links_records_despite_typos_and_address_and_name_changes(spark, tmp_path):
    contact = {"address_line1": "1 Mill Lane", "telephone_number": "555 010 1234"}
    marlo = {
        "first_name": "Marlo",
        "last_name": "Fenwick",
        "date_of_birth": date(1980, 5, 6),
    }
    renamed = {**marlo, "last_name": "Ashdown"}
    members = [
        member(1, **marlo, **contact),
        member(2, **{**marlo, "last_name": "FENWIKC "}),
        member(3, **{**marlo, "first_name": "Quill"}, **contact),
        member(4, **{**marlo, "date_of_birth": date(2010, 1, 1)}, **contact),
        member(5, first_name="Jon", last_name="Reed", email_address="none"),
        member(6, first_name="Jan", last_name="Reed", email_address="none"),
    ]
    archive = [
        archived_member(
            1,
            **renamed,
            telephone_number="(555) 010-1234",
            email_address="m.a@example.org",
        )
    ]
    sparse_fields = {
        "first_name": "marlo",
        "last_name": None,
        "date_of_birth": None,
        "email_address": "M.A@example.org",
    }
    applications = 2 * [application(1, **sparse_fields)]
    export = write_export(
        tmp_path, {MEMBERS: members, ARCHIVE: archive, APPLICATIONS: applications}
    )

    matches = {
        (row.source, row.record_id): row
        for row in fuzzy_member_matching(spark, export).collect()
    }
    assert matches.keys() == {
        ("members", 1),
        ("members", 2),
        ("archived_members", 1),
        ("member_applications", 1),
    }
    people = {
        (row.person_source, row.person_id, row.person_records)
        for row in matches.values()
    }
    assert people == {("archived_members", 1, 4)}
    assert matches["member_applications", 1].agreeing_details == "first,email"
    assert all(0.5 < row.match_score < 1 for row in matches.values())


def test_scoring_accepts_swapped_birth_day_and_month_but_rejects_similar_first_names(
    spark, tmp_path
):
    shared_fields = {
        "first_name": "Ines",
        "last_name": "Vale",
        "address_line1": "1 Mill Lane",
        "telephone_number": "5550101",
    }
    members = [
        member(1, **shared_fields, date_of_birth=date(1980, 5, 6)),
        member(2, **shared_fields, date_of_birth=date(1980, 6, 5)),
        member(
            3, first_name="Maria", last_name="Stone", telephone_number="555 010 0003"
        ),
        member(
            4, first_name="Mario", last_name="Stone", telephone_number="555 010 0004"
        ),
    ]
    matches_df = fuzzy_member_matching(
        spark, write_export(tmp_path, {MEMBERS: members})
    )
    assert rows_of(matches_df, "record_id", "person_id") == [(1, 1), (2, 1)]


def test_finds_matches_when_many_records_share_a_match_key(spark, tmp_path):
    def make_member(key, first_name, birth_date, **overrides):
        defaults = {
            "address_line1": f"{key} Lane",
            "telephone_number": f"555{key:05}",
            "date_of_birth": birth_date,
        }
        return member(
            key, first_name=first_name, last_name="Stone", **defaults | overrides
        )

    # Maria and Marie match because they share a contact field, or because too few non-null fields differ.
    contact = {"address_line1": "1 Mill Lane", "telephone_number": "555 010 1234"}
    shared_field_cases = [
        (contact, contact),
        *(({name: value}, {name: value}) for name, value in contact.items()),
    ]
    members, expected = [], []
    for case, (maria, marie) in enumerate(
        [*shared_field_cases, ({"telephone_number": None}, {"email_address": None})]
    ):
        base_id, birth_date = 100 * case, date(1950 + 11 * case, 1 + case, 20)
        distractor_ids = range(base_id + 2, base_id + 60)
        members += [
            make_member(base_id, "Maria", birth_date, **maria),
            make_member(base_id + 1, "Marie", birth_date, **marie),
        ]
        members += [make_member(key, "Mario", birth_date) for key in distractor_ids]
        expected += [
            (base_id, base_id),
            (base_id + 1, base_id),
            *((key, distractor_ids[0]) for key in distractor_ids),
        ]
    matches_df = fuzzy_member_matching(
        spark, write_export(tmp_path, {MEMBERS: members})
    )
    assert rows_of(matches_df, "record_id", "person_id") == expected


def test_matching_has_high_precision_and_recall_with_injected_typos(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(80)]

    def add_typo(name):
        index = rng.randrange(len(name))
        return (
            name[:index] + rng.choice(["", "x", name[index] + "x"]) + name[index + 1 :]
        )

    people = []
    for household in range(500):
        household_fields = {
            "address_line1": f"{household} Lane",
            "telephone_number": f"555{household:05}",
        }
        household_fields["last_name"] = rng.choice(names)
        for day_offset in rng.sample(range(20_000), 3):
            personal_fields = {
                "first_name": rng.choice(names),
                "date_of_birth": date(1950, 1, 1) + timedelta(day_offset),
            }
            people.append(household_fields | personal_fields)
    # Each archived duplicate has a different email and one typo; every fifth also has a new address and phone number.
    duplicates = []
    for key, person in enumerate(people[:600]):
        field = rng.choice(["first_name", "last_name", "date_of_birth"])
        birth_date = person["date_of_birth"]
        corrupted_value = (
            birth_date + timedelta(1 if birth_date.day % 10 == 0 else -1)
            if field == "date_of_birth"
            else add_typo(person[field])
        )
        new_contact = (
            {"address_line1": f"{key} Close", "telephone_number": f"777{key:05}"}
            if key % 5 == 0
            else {}
        )
        duplicates.append(
            archived_member(key, **{**person, field: corrupted_value, **new_contact})
        )
    export = write_export(
        tmp_path,
        {
            MEMBERS: [member(key, **fields) for key, fields in enumerate(people)],
            ARCHIVE: duplicates,
        },
    )
    matches = rows_of(
        fuzzy_member_matching(spark, export).filter("source = 'members'"),
        "record_id",
        "matched_id",
    )
    true_positives = sum(record_id == matched_id for record_id, matched_id in matches)
    print(
        f"precision {true_positives / len(matches):.3f}, recall {true_positives / len(duplicates):.3f}"
    )
    assert true_positives >= 0.99 * len(matches) and true_positives >= 0.8 * len(
        duplicates
    )


def test_large_duplicate_cluster_yields_one_row_per_record(spark, tmp_path):
    duplicates = [member(key, first_name="Walk", last_name="In") for key in range(3000)]
    rows = fuzzy_member_matching(
        spark, write_export(tmp_path, {MEMBERS: duplicates})
    ).collect()
    assert len(rows) == 3000 and {
        (row.person_id, row.person_records) for row in rows
    } == {(0, 3000)}


def test_records_with_identical_names_emit_each_match_key_once(spark, tmp_path):
    person = member(1, last_name="Featherstonehaugh", telephone_number="555 010 1234")
    export = write_export(tmp_path, {MEMBERS: [person, {**person, "member_id": 2}]})
    keys_df = _build_match_keys(
        person_records(read_table(spark, export, MEMBERS), MEMBERS)
    )
    assert rows_of(keys_df, "kind", "node.record_id") == [
        (kind, key) for kind in range(len(MATCH_KEYS)) for key in (1, 2)
    ]


def test_finds_duplicates_for_both_hot_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_DRAW", 2)
    duplicate_rows = [(number, "crowded") for number in range(500)] + [
        (500, "pair"),
        (501, "pair"),
    ]
    df = make_dataframe(
        spark, "number bigint, value string", [*duplicate_rows, (502, "alone")]
    )
    assert rows_of(joins.find_rows_with_duplicate_key(df, ["value"])) == duplicate_rows


def test_recovers_planted_communities_despite_noise_and_bulk_borrower(spark, tmp_path):
    rng = random.Random(0)
    num_groups = 6
    group_size = 20
    bulk_borrower_id = 500
    isolated_id = 600
    nodes = range(num_groups * group_size)
    edges = [
        (member_id, item_id)
        for member_id in nodes
        for item_id in nodes
        if rng.random()
        < (0.6 if member_id // group_size == item_id // group_size else 0.03)
    ]
    edges += [(bulk_borrower_id, item_id) for item_id in nodes] + [
        (isolated_id, isolated_id),
        (0, 700),
    ]
    loans = [loan(key, *edge) for key, edge in enumerate(edges)]
    rows = reading_communities(
        spark, write_export(tmp_path, {LOANS: loans, CATALOGUE: map(item, nodes)})
    ).collect()

    community_by_node = {(row.node_kind, row.node_id): row.community_id for row in rows}
    groups_by_community = defaultdict(set)
    for (_, node), label in community_by_node.items():
        if node in nodes:
            groups_by_community[label].add(node // group_size)
    assert len(community_by_node) == len(rows) == 2 * len(nodes) + 4
    assert sorted(map(sorted, groups_by_community.values())) == [
        [group] for group in range(num_groups)
    ]
    assert community_by_node["item", 700] == community_by_node["member", 0]
    isolated_community = {
        node
        for node, label in community_by_node.items()
        if label == community_by_node["member", isolated_id]
    }
    assert isolated_community == {("member", isolated_id), ("item", isolated_id)}
    assert all(
        row.leading_title and row.community_items >= group_size
        for row in rows
        if row.node_id != isolated_id
    )


def test_hub_item_does_not_merge_communities(spark, tmp_path):
    edges = [
        (member_id, item_id)
        for member_id in range(300)
        for item_id in (0, 1 + member_id // 5)
    ]
    loans = [loan(key, *edge) for key, edge in enumerate(edges)]
    rows = reading_communities(spark, write_export(tmp_path, {LOANS: loans})).collect()
    group_labels = {
        (row.node_id // 5, row.community_id)
        for row in rows
        if row.node_kind == "member"
    }
    assert (
        len(rows) == 361
        and len(group_labels) == len({row.community_id for row in rows}) == 60
    )


@pytest.mark.parametrize("job", [reading_communities, item_recommendations])
def test_checkpointed_rows_scale_linearly_for_bulk_borrowers(spark, tmp_path, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows_written = []
    for num_items in (500, 1000):
        loans = [
            loan(6 * item_id + member_id, member_id, item_id, "2020-01-01")
            for item_id in range(num_items)
            for member_id in range(6)
        ]
        existing_files = set(checkpoint_dir.rglob("*.parquet"))
        job(
            spark,
            write_export(
                tmp_path / str(num_items),
                {LOANS: loans, CATALOGUE: map(item, range(num_items))},
            ),
        ).collect()
        rows_written.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
            )
        )
    assert rows_written[1] <= 2.1 * rows_written[0]
