"""Score document quality from text and source site using hierarchical empirical Bayes.

A host's label rate varies around the corpus rate, and a path's rate around its host's. The variance
at each level is estimated from the corpus by the method of moments and sets the strength of a beta
prior, measured in documents. Sites with few documents are therefore shrunk towards their parent,
while large sites are dominated by their own data. A document's posterior odds are its site's
leave-one-out odds times the likelihood ratio from a text classifier.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.text_classifier import SAMPLE_ROWS, TextClassifier
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 10_000.0


def url_host(url: Column) -> Column:
    """Return the lower-cased host without `www.`, or null for a malformed URL."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _prior_strength(
    ss_between: float, dof: int, effective_size: float, rate: float
) -> float:
    """Estimate a level's prior strength, in documents, from the variance beyond sampling noise.

    `ss_between` is the between-group sum of squares, `dof` its degrees of freedom, and
    `effective_size` the document count that scales the true variance of the rates.
    """
    excess = ss_between / (rate * (1 - rate)) - dof
    if dof <= 0 or excess <= 0:
        return _STRONGEST_PRIOR
    return min(_STRONGEST_PRIOR, max(_WEAKEST_PRIOR, effective_size / excess - 1))


def _fit_priors(
    paths_df: DataFrame, label_ids: range
) -> list[tuple[float, float, float]]:
    """Return (corpus rate, host prior strength, path prior strength) for each label."""
    hosts_df = paths_df.groupBy("host_key").agg(
        F.count("*").alias("paths"),
        F.sum("n").alias("n"),
        F.expr("sum(n * n) / sum(n) AS typical"),
        *(F.expr(f"sum(sum{k}) AS sum{k}") for k in label_ids),
        *(F.expr(f"sum(sum{k} * sum{k} / n) AS squares{k}") for k in label_ids),
    )
    terms = ["1", "paths", "n", "n * n", "typical"]
    terms += [
        term
        for k in label_ids
        for term in (f"sum{k}", f"sum{k} * sum{k} / n", f"squares{k}")
    ]
    sums = hosts_df.agg(*(F.sum(F.expr(term)) for term in terms)).first()
    n_hosts, n_paths, n, n_squared, weighted_size_sum, *moments = sums
    if not n_hosts:
        return [(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR) for _ in label_ids]

    priors = []
    for k in label_ids:
        total, ss_host, ss_path = moments[3 * k : 3 * k + 3]
        rate = (total + 0.5) / (n + 1)
        host_strength = _prior_strength(
            ss_host - total**2 / n, n_hosts - 1, n - n_squared / n, rate
        )
        path_strength = _prior_strength(
            ss_path - ss_host, n_paths - n_hosts, n - weighted_size_sum, rate
        )
        priors.append((rate, host_strength, path_strength))
    return priors


def with_site_posteriors(scored_df: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """Combine each row's `evidence`, one log likelihood ratio per label, with its site's prior.

    `scored_df` has `doc_id`, `host`, `path` and `evidence`, and is read more than once. `rates`
    maps label names to base rates. For each label, the result has the columns `<label>` (the
    posterior probability), `<label>_evidence` and `<label>_prior` (the site's prior).
    """
    label_ids = range(len(rates))
    evidence = F.col("evidence")
    host, path = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("host", "path")
    )
    keyed_df = scored_df.withColumns({"host_key": host, "path_key": path})
    text_probs = [
        _sigmoid(evidence[k] + math.log(r / (1 - r)))
        for k, r in enumerate(rates.values())
    ]
    sums = [F.sum(text_probs[k]).alias(f"sum{k}") for k in label_ids]
    paths_df = keyed_df.groupBy("host_key", "path_key").agg(
        F.count("*").cast("double").alias("n"), *sums
    )
    paths_df = stage(paths_df)
    priors = _fit_priors(paths_df, label_ids)

    # Downweight large paths: the path prior strength bounds a path's contribution to its host.
    for k, (_, _, path_strength) in enumerate(priors):
        weight = (path_strength + 1) / (F.col("n") + path_strength)
        weighted_cols = {
            f"votes{k}": weight * F.col("n"),
            f"ayes{k}": weight * F.col(f"sum{k}"),
        }
        paths_df = paths_df.withColumns(weighted_cols)
    weighted_cols = [f"{name}{k}" for k in label_ids for name in ("votes", "ayes")]
    hosts_df = paths_df.groupBy("host_key").agg(
        *(F.sum(name).alias(f"all_{name}") for name in weighted_cols)
    )
    sites_df = Lookup(stage(hosts_df), "host_key").join(
        paths_df, "inner", spread_by="path_key"
    )
    joined_df = Lookup(stage(sites_df), "host_key", "path_key").join(
        keyed_df, "inner", spread_by="doc_id"
    )

    columns = []
    for k, (name, (rate, host_strength, path_strength)) in enumerate(
        zip(rates, priors, strict=True)
    ):
        other_positives = F.expr(f"all_ayes{k} - ayes{k}")
        other_total = F.expr(f"all_votes{k} - votes{k}")
        host_rate = (other_positives + host_strength * rate) / (
            other_total + host_strength
        )
        prior = (F.col(f"sum{k}") - text_probs[k] + path_strength * host_rate) / (
            F.col("n") - 1 + path_strength
        )
        prior = F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9))
        columns += [
            _sigmoid(evidence[k] + F.log(prior / (1 - prior))).alias(name),
            evidence[k].alias(f"{name}_evidence"),
            prior.alias(f"{name}_prior"),
        ]
    return joined_df.select("doc_id", "host", "path", *columns)


def rate_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label_names: Sequence[str] = ("quality", "toxic"),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return label probabilities for each input row, with the schema of `with_site_posteriors`.

    The classifier is trained on at most `sample_rows` rows of `labels`; the site statistics cover
    all documents. `host` and `path` are expressions over `docs`, such as `url_host(url)` and
    `url_section(url)`. Null or empty hosts and paths form their own group, null text is treated as
    empty, duplicate rows are counted separately, and other columns are ignored.
    """
    classifier = TextClassifier.fit(docs, labels, label_names, sample_rows)
    evidence = classifier.evidence(docs["text"]).alias("evidence")
    scored_df = stage(
        docs.select("doc_id", host.alias("host"), path.alias("path"), evidence)
    )
    return with_site_posteriors(scored_df, classifier.rates)
