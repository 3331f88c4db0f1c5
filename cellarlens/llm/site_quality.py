"""Text quality by hierarchical empirical Bayes: a document's own evidence and its site's record.

A classifier over text statistics gives each document a probability of being good.  A
site's record is the sum of its documents' probabilities, shrunk towards the whole
collection's mean, and a section's record is shrunk towards its site's.  How strongly
depends on how much sites, and sections within sites, really differ, so a section with a
handful of documents says little and one with thousands speaks for itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from cellarlens.llm.folds import bounded_sample, log_odds_shift, sampling_shares
from cellarlens.llm.quality_rules import text_statistics
from cellarlens.session import materialize

_FEATURES = {
    "length": "log1p(n_words)",
    "short": "exp(-n_words / 50)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "log1p(10 * try_divide(n_symbols, n_words))",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "log1p(n_dup_lines)",
}


# What a reader of a page doesn't see; an element left open goes on to the end, as in browsers
_HIDDEN = r"(?is)<(script|style|head|nav|footer|aside|noscript|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BREAKS = r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|td|th|table|section|article|main|pre|blockquote)\b[^>]*+>"
_CHARACTERS = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?:(?i)www\.)?([^/?#:\s]+)"
_FOLDER = r"^\s*(?:[A-Za-z][\w+.-]*:)?//[^/?#]*(/[^/?#]+)/"


def page_texts(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col``, ``host``, ``path`` and ``text`` of every row of ``pages`` (``id_col``, ``url``, ``html``).

    ``host`` is in lower case, without www; ``path`` is the first folder of the URL's
    path.  Where a URL has none, or is null, they are empty.  ``text`` is what a reader
    sees, one line per block, and null where the html is.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    text = F.regexp_replace(F.regexp_replace(F.col("html").cast("string"), _HIDDEN, "\n"), _BREAKS, "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z!][^>]*+>", "")
    for name, character in _CHARACTERS.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return pages.select(id_col, F.lower(F.regexp_extract(url, _HOST, 1)).alias("host"),
                        F.regexp_extract(url, _FOLDER, 1).alias("path"), text.alias("text"))


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _document_scores(stats: DataFrame, labels: DataFrame, id_col: str, per_label: int) -> DataFrame:
    """``stats`` with ``text_score``, the probability of label 1 by the text alone."""
    known = labels.select(id_col, F.col("quality").cast("double").alias("label")).where("label in (0, 1)")
    shares = sampling_shares(known, "label", per_label)
    chosen = F.broadcast(bounded_sample(known, "label", shares, id_col))
    assemble = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform
    measured = stats.withColumns({name: F.coalesce(F.expr(value), F.lit(0.0)) for name, value in _FEATURES.items()})
    sample = measured.join(chosen, id_col)
    kinds = {row["label"] for row in sample.select("label").distinct().collect()}
    if len(kinds) < 2:  # nothing to tell apart: every text is as likely good as the labels say
        return stats.withColumn("text_score", F.lit(float(*kinds) if kinds else 0.5))
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(assemble(sample))
    scored = model.transform(assemble(measured))
    log_odds = vector_to_array("rawPrediction")[1] - log_odds_shift(shares)
    return scored.select(*stats.columns, (1 / (1 + F.exp(-log_odds))).alias("text_score"))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior counts for, by the method of moments.

    ``groups`` has ``n`` documents and the sum ``good`` of each group.  The spread of the
    groups' means around ``prior`` beyond what chance gives is their real difference.
    """
    chance = prior * (1 - prior)
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)) - F.sum(chance)
    row = groups.agg(F.sum(F.col("n") * chance).alias("chance"), spread.alias("spread")).first()
    if not row["chance"] or row["spread"] <= 0:
        return 1e6  # no real difference: the prior decides
    return min(max(row["chance"] / row["spread"] - 1, 1.0), 1e6)


def site_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", site_col: str = "host",
                 section_col: str = "path", also: tuple[str, ...] = (), per_label: int = 20_000,
                 threshold: float = 0.5) -> DataFrame:
    """``id_col``, the columns ``also``, ``text_score``, ``site_score``, ``score`` and ``kept`` of every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 not); about ``per_label`` of each
    train the text classifier, which reads whole texts; rows without a label, or with a null
    id, are scored by what it learnt.  ``site_score`` is the record of the document's section
    (``section_col`` within ``site_col``) without the document itself; ``score`` combines
    both, and ``kept`` is whether it reaches ``threshold``.  Null is a site or section like
    any other; null and empty texts are texts without words.  Repeated rows each get a row;
    other columns are ignored, whatever their names.
    """
    extra = [f"also_{i}" for i in range(len(also))]
    named = docs.select(id_col, *[F.col(c).alias(e) for c, e in zip(also, extra, strict=True)],
                        F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site"),
                        F.coalesce(F.col(section_col).cast("string"), F.lit("\0")).alias("section"), "text")
    stats = materialize(text_statistics(named), "statistics")
    scored = materialize(_document_scores(stats, labels, id_col, per_label)
                         .select(id_col, *extra, "site", "section", "text_score"), "scored")
    sums = [F.count("*").alias("n"), F.sum("text_score").alias("good")]
    sections = materialize(scored.groupBy("site", "section").agg(*sums), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = F.lit(0.5 if total is None else float(total))
    site_weight = _strength(sites, mean)
    sites = sites.select("site", ((F.col("good") + site_weight * mean) / (F.col("n") + site_weight)).alias("site_mean"))
    records = sections.join(sites, "site")
    weight = _strength(records, F.col("site_mean"))
    others = (F.col("good") - F.col("text_score") + weight * F.col("site_mean")) / (F.col("n") - 1 + weight)
    combined = _logit(F.col("text_score")) + _logit(F.col("site_score")) - _logit(mean)
    return (scored.join(records, ["site", "section"]).withColumn("site_score", others)
            .withColumn("score", 1 / (1 + F.exp(-combined)))
            .select(id_col, *[F.col(e).alias(c) for c, e in zip(also, extra, strict=True)],
                    "text_score", "site_score", "score", (F.col("score") >= threshold).alias("kept")))
