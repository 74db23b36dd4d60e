import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from meterhouse.llm.pitman_yor import PitmanYorModel, Prior
from meterhouse.llm.queries import document_perplexities
from meterhouse.llm.seating import draw_opening_rates, draw_tables, log_stirling
from meterhouse.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def counted(training: list, rows: list) -> list[tuple]:
    """Return each row's ID, token count, known-token count and add-one smoothed unigram score."""
    counts = Counter(token for _, text in training for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for doc_id, text in rows
        if (freqs := [counts[token] for token in tokens(text)])
    ]


def exact_scores(
    training: list[str], eval_texts: list[str], prior: Prior
) -> list[float]:
    """Compute log probabilities under the posterior mean by enumerating all seating arrangements."""
    bigrams = Counter(
        pair for text in training for pair in pairwise([END, *tokens(text)])
    )
    stirling = np.exp(log_stirling(20, prior.discount))
    root_stirling = np.exp(log_stirling(20, prior.root_discount))
    uniform = 1 / (len({word for _, word in bigrams}) + 1)
    eval_bigrams = {
        pair for text in eval_texts for pair in pairwise([END, *tokens(text)])
    }
    weighted_sums, evidence = defaultdict(float), 0.0

    def rising_factorial(start, step, count):
        return math.prod(start + step * n for n in range(count))

    for seating in product(*(range(1, count + 1) for count in bigrams.values())):
        tables = Counter(dict(zip(bigrams, seating, strict=True)))
        context_tables, word_tables, context_counts = Counter(), Counter(), Counter()
        for (context, word), count in tables.items():
            context_tables[context] += count
            word_tables[word] += count
            context_counts[context] += bigrams[context, word]
        seating_weight = math.prod(
            stirling[bigrams[pair], count] for pair, count in tables.items()
        )
        seating_weight *= math.prod(
            rising_factorial(prior.strength, prior.discount, n)
            for n in context_tables.values()
        )
        seating_weight /= rising_factorial(prior.root_strength, 1, word_tables.total())
        for root_seating in product(
            *(range(1, count + 1) for count in word_tables.values())
        ):
            root_tables = Counter(dict(zip(word_tables, root_seating, strict=True)))
            weight = seating_weight * rising_factorial(
                prior.root_strength, prior.root_discount, root_tables.total()
            )
            weight *= math.prod(
                root_stirling[word_tables[w], t] * uniform**t
                for w, t in root_tables.items()
            )
            evidence += weight
            for context, word in eval_bigrams:
                parent_prob = (
                    word_tables[word] - prior.root_discount * root_tables[word]
                )
                parent_prob += (
                    prior.root_strength + prior.root_discount * root_tables.total()
                ) * uniform
                parent_prob /= prior.root_strength + word_tables.total()
                numerator = (
                    bigrams[context, word] - prior.discount * tables[context, word]
                )
                numerator += (
                    prior.strength + prior.discount * context_tables[context]
                ) * parent_prob
                weighted_sums[context, word] += (
                    weight * numerator / (prior.strength + context_counts[context])
                )
    probs_by_text = [
        [weighted_sums[pair] / evidence for pair in pairwise([END, *tokens(t)])]
        for t in eval_texts
    ]
    return [sum(map(math.log10, probs)) for probs in probs_by_text]


def test_stirling_numbers_match_known_values():
    assert np.exp(log_stirling(3, 0.5)[3, 1:]) == pytest.approx([0.5 * 1.5, 3 * 0.5, 1])


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 600])
@pytest.mark.parametrize("rate", [0.01, 1.0, 15.0, 200.0, 1e5])
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    counts = np.arange(1, customers + 1)
    pmf = log_stirling(customers, 0.8)[customers, 1:] + counts * math.log(rate)
    pmf = np.exp(pmf - pmf.max()) / np.exp(pmf - pmf.max()).sum()
    mean = pmf @ counts
    stddev = math.sqrt(pmf @ (counts - mean) ** 2)
    rates = np.full((20_000, 1), rate)
    rng = np.random.default_rng(1)
    samples = draw_tables(np.array([customers]), rates, 0.8, rng)
    tolerance = 0.03 if customers <= 64 else 0.35
    assert samples.mean() == pytest.approx(mean, abs=tolerance * stddev + 0.02)
    assert samples.std() == pytest.approx(stddev, abs=tolerance * stddev + 0.03)


def test_gibbs_sweeps_match_sequential_chinese_restaurant_process():
    rng = np.random.default_rng(2)
    customers = np.array([30])
    sequential_tables = np.ones(5_000)
    gibbs_tables = np.ones((5_000, 1))
    for seated in range(1, 30):
        sequential_tables += rng.random(5_000) < (2 + 0.5 * sequential_tables) / (
            2 + seated
        )
    for _ in range(20):
        gibbs_tables = draw_tables(
            customers, draw_opening_rates(gibbs_tables, 0.5, 2, rng), 0.5, rng
        )
    assert gibbs_tables.mean() == pytest.approx(sequential_tables.mean(), rel=0.03)


def test_averaged_chains_match_the_enumerated_posterior(spark):
    training = ["a b a b a b", "a b c", "C a"]
    eval_texts = ["a b", "b a c", "c c new", "", "a b a b a b"]
    prior = Prior(0.6, 1.0, 0.4, 2.0)
    docs = documents(spark, enumerate(training))
    model = PitmanYorModel.fit(docs, prior, chains=150, bytes_per_cell=7)
    scored = model.score(
        documents(spark, enumerate(eval_texts)), bytes_per_cell=3
    ).collect()
    actual = [row.score for row in sorted(scored)]
    assert actual == pytest.approx(exact_scores(training, eval_texts, prior), rel=0.03)


def test_reloaded_model_scores_edge_case_documents(spark, tmp_path):
    rows = edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    PitmanYorModel.fit(docs, sweeps=1, bytes_per_cell=40_000, fan_out=4).save(
        str(tmp_path)
    )
    model = PitmanYorModel.load(spark, str(tmp_path))
    rows.append((1, "never seen"))
    scored = model.score(
        with_conflicting_columns(documents(spark, rows)), bytes_per_cell=10_000
    ).collect()
    assert_same_rows([row[:4] for row in scored], counted(rows[:-1], rows))
    assert all(row.score < 0 and 1 < row.perplexity < math.inf for row in scored)
    assert model.score(documents(spark, [])).collect() == []


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = PitmanYorModel.fit(documents(spark, []), sweeps=1)
    scored_df = model.score(documents(spark, [(1, "a b")]))
    assert_same_rows(scored_df.collect(), [(1, 3, 0, 0.0, 0.0, 1.0)])


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    training = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 != 2]
    scored = document_perplexities(spark, medium_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored]
    assert_same_rows(actual, counted(training, rows))
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(row.text)) for row in training)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(training)
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
