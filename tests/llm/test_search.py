"""Tests for top-k search against brute-force scoring of all pairs."""

import random
from collections import Counter

import pytest

from shufflescope.llm import queries, search
from shufflescope.llm.sql import EXACT_NEIGHBOURS_SQL
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support.results import assert_matches_sql, physical_plan


def make_sparse_vectors_df(spark, rows):
    schema = "vec_id BIGINT, terms ARRAY<BIGINT>, weights ARRAY<BIGINT>"
    return with_conflicting_columns(create_dataframe(spark, rows, schema))


def top_k_in_python(query_vectors, candidates, k):
    def dot_product(query, candidate):
        weights = Counter()
        for term, weight in zip(*candidate[1:]):
            weights[term] += weight
        return sum(weights[term] * weight for term, weight in zip(*query[1:]))

    for query in query_vectors:
        ranked = sorted(
            (-dot_product(query, candidate), candidate[0])
            for candidate in candidates
            if candidate[0] != query[0]
        )
        yield from (
            (query[0], rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(
    ("k", "query_block", "candidate_block", "scale"),
    [(5, 8, 50, 1), (500, 100, 1000, 10**8)],
)
def test_sparse_vectors_with_many_ties_match_brute_force(
    spark, k, query_block, candidate_block, scale
):
    rng = random.Random(1)
    rows = []
    for vec_id in rng.sample(range(-100, 900), 200):
        terms = [
            rng.choice([0, 2**40, rng.randrange(60)]) for _ in range(rng.randint(0, 5))
        ]
        rows.append((vec_id, terms, [scale * rng.randint(-2, 2) for _ in terms]))
    invalid_rows = [
        (None, [0], [1]),
        (1000, None, [1]),
        (1001, [0], [None]),
        (1002, [None], [1]),
        (1003, [0, 1], [1]),
    ]
    query_vectors, candidates = (
        make_sparse_vectors_df(spark, [*subset, *subset[:3], *invalid_rows])
        for subset in (rows[:30], rows[10:])
    )
    result = search.top_k(query_vectors, candidates, k, query_block, candidate_block)
    assert sorted(result.collect()) == sorted(top_k_in_python(rows[:30], rows[10:], k))
    assert "Cartesian" not in physical_plan(
        result
    ) and "Broadcast" not in physical_plan(result)


def test_query_matches_sql_on_stored_edge_case_and_empty_tables(
    spark, stored_lab, tmp_path
):
    infinity = float("inf")
    edge_case_rows = [
        (0, [0.5, -0.001]),
        (20, []),
        (40, None),
        (60, [None, 1.0]),
        (1, [infinity, 0.0]),
        (2, [float("nan")]),
    ]
    edge_case_rows += [
        (3, [-infinity]),
        (4, [0.5]),
        (5, [0.5, 0.0, 9.0]),
        (-20, [-0.3, 0.7]),
        (6, [0.0, 0.0]),
    ]
    labs = write_corpus(
        tmp_path / "odd", embeddings=[(*row, None) for row in edge_case_rows]
    ), write_corpus(tmp_path / "empty")
    for lab in (stored_lab, *labs):
        result = queries.exact_neighbours(spark, lab)
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]
        assert_matches_sql(result, lab, EXACT_NEIGHBOURS_SQL)


def test_score_overflow_raises_instead_of_wrapping(spark):
    vectors = make_sparse_vectors_df(spark, [(1, [0], [2**32]), (2, [0], [2**32])])
    assert (
        search.top_k(
            vectors.limit(1),
            make_sparse_vectors_df(spark, [(1, [0], [2**32]), (3, [0], [1])]),
            1,
        )
        .first()
        .score
        == 2**32
    )
    with pytest.raises(Exception, match="OverflowError"):
        search.top_k(vectors, vectors, 1).collect()
