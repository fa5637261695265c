"""Test fuzzy matching of customers into candidate same-as links. All names and contact details are synthetic."""

import random
from itertools import combinations

from chronomart.identity.queries import match_similar_customers
from chronomart.identity.similarity import find_similar_accounts
from chronomart.sources.schemas import CUSTOMERS
from tests.support import customer, day, make_source_df, to_sorted_tuples, write_sources


def make_account(customer_id, full_name, email, phone=None):
    return customer(customer_id, day(1), full_name=full_name, email=email, phone=phone)


def are_similar(left, right):
    def get_deletion_variants(text):
        return {text} | {text[:i] + text[i + 1 :] for i in range(len(text))}

    return bool(get_deletion_variants(left) & get_deletion_variants(right))


def connected_components(edges):
    components = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return sorted(map(sorted, components))


def test_match_requires_similar_name_and_one_similar_contact(spark):
    accounts = [
        make_account(1, "Mira Quillon", "mira@example.test", "+999-000-123456"),
        make_account(2, " mira  QUILON 🌿", "other@example.test", "999 000 123465"),
        make_account(3, "Mira Quillon", "MIRA1@example.test "),
        make_account(4, "Mira Quillon", "namesake@example.test", "+999-555-000000"),
        make_account(5, "Tomas Brevik", "mira@example.test", "+999-000-123456"),
        make_account(6, "Жора Лендижа", "none", "n/a"),
        make_account(7, "Жора Лендижа", "none", "n/a"),
        make_account(8, "", "blank@example.test"),
        make_account(9, "?", "blank@example.test"),
    ]
    candidates_df = find_similar_accounts(
        make_source_df(spark, CUSTOMERS, accounts + accounts)
    )
    match_columns = "matched_on", "name_edits", "contact_edits", "score"
    actual = to_sorted_tuples(
        candidates_df, "customer_id", "same_as_customer_id", *match_columns
    )
    assert [row[:5] for row in actual] == [(2, 1, "phone", 1, 2), (3, 1, "email", 0, 1)]
    assert 0.8 < actual[0][5] < actual[1][5] < 1


def test_candidates_are_true_matches_with_same_components_as_brute_force(spark):
    rng = random.Random(11)

    def make_random_string(min_length):
        return "".join(rng.choices("ab", k=rng.randrange(min_length, min_length + 3)))

    accounts = [
        make_account(
            customer_id,
            make_random_string(rng.choice([1, 5])),
            f"{make_random_string(7)}@x",
        )
        for customer_id in range(200)
    ]
    true_matches = {
        (right["customer_id"], left["customer_id"])
        for left, right in combinations(accounts, 2)
        if all(
            are_similar(left[column], right[column])
            for column in ("full_name", "email")
        )
    }
    candidate_pairs = to_sorted_tuples(
        find_similar_accounts(make_source_df(spark, CUSTOMERS, accounts)),
        "customer_id",
        "same_as_customer_id",
    )
    assert len(connected_components(true_matches)) > 5
    assert set(candidate_pairs) <= true_matches
    assert connected_components(candidate_pairs) == connected_components(true_matches)


def test_candidates_include_short_and_reordered_names_and_exclude_exact_matches(
    spark, tmp_path
):
    name_pairs = [
        ("Li Na", "Li Ma"),
        ("王小明", "王晓明"),
        ("Mira Quillon", "Quillon, Mira"),
    ]
    name_pairs += [("Tomas Brevik", "TOMAS  Brevik"), ("Kara Dunn", "Cara Dunn")]
    accounts = [
        make_account(
            10 * pair_index + offset, name, f"{'abcde'[pair_index] * 5}@example.test"
        )
        for pair_index, names in enumerate(name_pairs)
        for offset, name in enumerate(names)
    ]
    candidates_df = match_similar_customers(
        spark, write_sources(tmp_path, src_customers=accounts)
    )
    actual = to_sorted_tuples(
        candidates_df, "customer_id", "same_as_customer_id", "name_edits"
    )
    assert actual == [(1, 0, 1), (11, 10, 1), (21, 20, 0), (41, 40, 1)]
    exact_matches_df = find_similar_accounts(
        make_source_df(spark, CUSTOMERS, accounts)
    ).filter("is_exact")
    assert to_sorted_tuples(
        exact_matches_df, "customer_id", "same_as_customer_id", "score"
    ) == [(31, 30, 1.0)]


def test_empty_input_returns_no_candidates(spark, empty_dir):
    assert match_similar_customers(spark, empty_dir).isEmpty()
