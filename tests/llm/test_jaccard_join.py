"""Test the Jaccard join against an all-pairs reference, and MinHash pruning in isolation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from aislewise.llm import jaccard_join, minhash, queries
from aislewise.llm.jaccard_join import JoinSettings, drop_near_duplicates, join_similar
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
    make_documents,
    generate_text,
)
from tests.support import get_recorded_data_dir


def shingles(text, n):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))
    }


def all_pairs_join(rows, n_words=5, threshold=0.8):
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    components = [{row_idx} for row_idx in range(len(rows))]
    degrees = Counter()
    for (a, b), n_common in overlaps.items():
        if (
            n_common / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
            >= threshold
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for row_idx in merged:
                components[row_idx] = merged
    for row_idx, (doc_id, _) in enumerate(rows):
        yield doc_id, min(
            {rows[member_idx][0] for member_idx in components[row_idx]} - {None},
            default=None,
        ), degrees[row_idx]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded_rows():
    """Return near duplicates above and below the threshold, exact duplicates, an edit chain, and texts with a shared prefix."""
    rng = random.Random(5)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(120)]
        + [original] * 60
        + edit_chain
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 60))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_pairs_on_recorded_documents(spark):
    rows = (
        queries.read_corpus_table(spark, get_recorded_data_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.similar_documents(spark, get_recorded_data_dir())
    ) == to_multiset(all_pairs_join(rows))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(nodes_per_block=7),
        JoinSettings(n_words=2, threshold=0.6, shingles_per_block=2000),
    ],
    ids=["one block", "many blocks", "word pairs"],
)
def test_matches_all_pairs_on_dense_clusters(spark, crowded_rows, settings):
    result_df = join_similar(
        spark.createDataFrame(crowded_rows, DOCUMENTS_SCHEMA), settings
    )
    assert to_multiset(result_df) == to_multiset(
        all_pairs_join(crowded_rows, settings.n_words, settings.threshold)
    )


@pytest.mark.parametrize("nodes_per_block", [512, 7])
def test_keeps_lowest_doc_id_per_connected_component(
    spark, crowded_rows, nodes_per_block
):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(crowded_rows + crowded_rows[:20], DOCUMENTS_SCHEMA),
        "kept",
    )
    deduped_df = drop_near_duplicates(
        docs_df, JoinSettings(nodes_per_block=nodes_per_block)
    )
    expected_ids = {class_id for _, class_id, _ in all_pairs_join(crowded_rows)}
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        crowded_rows[doc_id] for doc_id in expected_ids
    )
    assert preserves_conflicting_columns(deduped_df)


def test_deduplicating_dense_cluster_uses_linear_number_of_tiles(spark, monkeypatch):
    rng = random.Random(9)
    original_visits = jaccard_join._visits
    visit_counts = []
    base_text = generate_text(rng, 200)
    monkeypatch.setattr(
        jaccard_join,
        "_visits",
        lambda df: visit_counts.append(original_visits(df).count())
        or original_visits(df),
    )
    docs_df = make_documents(
        spark, [apply_random_edits(rng, base_text, 1) for _ in range(1000)]
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            docs_df, JoinSettings(nodes_per_block=20)
        ).collect()
    ] == [0]
    # Comparing every tile (block pair) of the 50 blocks would take 50,000 node-to-tile assignments.
    assert sum(visit_counts) < 4_000


def test_matches_all_pairs_on_edge_cases(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 150_000)
    words = [f"w{n}" for n in range(14)]
    at_threshold_and_below = [" ".join(words[:n]) for n in (14, 12, 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *at_threshold_and_below,
        long_text,
        apply_random_edits(rng, long_text, 50),
        "Two Words",
        "two\nwords",
    ]
    rows = list(enumerate(texts))
    rows += [
        rows[4],
        (4, "the same id with another text"),
        (None, "two words"),
        (None, "no id"),
        (None, "no id"),
    ]
    result_df = join_similar(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "class_id", "node"
        )
    )
    assert to_multiset(result_df) == to_multiset(all_pairs_join(rows))


@pytest.mark.parametrize("texts", [[], ["alone"]], ids=["none", "one"])
def test_empty_or_single_document_input_is_unchanged(spark, texts):
    assert to_multiset(
        drop_near_duplicates(make_documents(spark, texts))
    ) == to_multiset(enumerate(texts))


def test_posterior_approximates_beta_distribution():
    posterior = minhash.similarity_posterior(0.8, 24)
    assert posterior[24] == pytest.approx(1 - 0.8**25, abs=1e-3)
    assert posterior[23] == pytest.approx(1 - 0.8**25 - 25 * 0.2 * 0.8**24, abs=1e-3)
    assert (np.diff(posterior) > 0).all()


@pytest.mark.parametrize(
    ("n_common", "n_steps", "surviving"), [(160, 10, 1.0), (100, 10, 0.0), (10, 1, 0.0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early(
    n_common, n_steps, surviving
):
    unions = np.random.default_rng(7).integers(0, 2**64, (500, 200), np.uint64)
    set_size = (200 + n_common) // 2
    signatures = b"".join(
        minhash.signature_of(hashes)
        for union in unions
        for hashes in (union[:set_size], union[-set_size:])
    )
    left = np.arange(0, 1000, 2)
    min_matches = minhash.min_matches_per_step(0.8, 1e-5)[:n_steps]
    candidates, _ = minhash.prune_pairs(
        np.frombuffer(signatures, np.uint8).reshape(1000, -1),
        left,
        left + 1,
        min_matches,
    )
    assert len(candidates) / len(left) == surviving
