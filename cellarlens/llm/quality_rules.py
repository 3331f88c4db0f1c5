"""Quality rules: text statistics and robust multivariate outliers, in Spark SQL alone.

Documents first pass two plain rules on length and repetition.  The others are compared
with their like: for each language and source, the minimum covariance determinant finds
the centre and spread of the densest part of the transformed statistics, and documents
far from it by Mahalanobis distance are rejected.  Outliers, however many of them agree,
stay outside that part as long as they are under half of the group, so they cannot make
themselves look usual.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame, Window, functions as F

from cellarlens.session import materialize

# Runs of anything but ASCII white space
_WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _same(other: str) -> str:
    """Whether window ``x`` has the words of window ``other``; the hashes are compared first."""
    words = " and ".join(f"get(words, x.at + {k}) = get(words, {other}.at + {k})" for k in range(3))
    return f"coalesce(x.hash = {other}.hash and {words}, false)"


# Words in windows of three words that occur twice or more.  Sorting windows by
# their hashes brings equal ones together.  The positions of those
# with an equal neighbour then cover min(3, gap to the next) words each.
_REPEATED_WORDS = _let(
    "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), "
    "(w, i) -> named_struct('hash', xxhash64(w, get(words, i + 1), get(words, i + 2)), 'at', i)))", "windows",
    _let(f"sort_array(transform(filter(windows, (x, i) -> {_same('get(windows, i - 1)')} "
         f"or {_same('get(windows, i + 1)')}), x -> x.at))", "found",
         "aggregate(transform(found, (at, i) -> least(3, coalesce(get(found, i + 1) - at, 3))), 0L, (a, b) -> a + b)"))

_STATISTICS = _let(_WORDS, "words", f"""named_struct(
    'n_words', cast(size(words) as long),
    'word_chars', cast(char_length(array_join(words, '')) as long),
    'n_repeat_words', {_REPEATED_WORDS})""")

_REPEATED_LINES = _let(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')", "written",
                       "cast(size(written) - size(array_distinct(written)) as long)")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with five counts over the whole text (null: as if empty).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows found twice or more.
    """
    text = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    return (text.withColumns({"statistics": F.expr(_STATISTICS),
                              "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
                              "n_dup_lines": F.expr(_REPEATED_LINES)})
            .select(*[c for c in docs.columns if c != "text"], "statistics.*", "n_symbols", "n_dup_lines"))


# The transformed statistics and, for each, a standard deviation that is always allowed:
# statistics that are the same in nearly all documents have no spread of their own.
_FLOORS = {"word_length": 0.05, "symbols": 0.1, "repeated_words": 0.15, "repeated_lines": 0.5}
_NAMES = list(_FLOORS)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_BINS_PER_DOUBLING = 8


def _transformed(stats: DataFrame, groups: list[str], prior_words: int = 100) -> DataFrame:
    """``stats`` with the columns of ``_FLOORS``, each of about equal spread for short and long texts.

    ``word_length`` is by how much words are longer than usual in the group, drawn towards 0
    by ``prior_words`` words of usual length, so that languages can be compared with each other.
    """
    usual = materialize(stats.groupBy(*groups).agg(
        F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5, 200).alias("usual")), "usual")
    return stats.join(usual, groups, "left").select(
        *stats.columns,
        ((F.col("word_chars") - F.col("n_words") * F.col("usual")) / (F.col("n_words") + prior_words)).alias("word_length"),
        F.log1p(10 * F.col("n_symbols") / F.col("n_words")).alias("symbols"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeated_words"),
        F.log1p(F.col("n_dup_lines").cast("double")).alias("repeated_lines"))


def _factored(centres: DataFrame, groups: list[str]) -> DataFrame:
    """From means ``m_i`` and covariances ``c_i_j`` to means and the Cholesky factor ``l_i_j``."""
    for i, j in _PAIRS:
        rest = F.col(f"c_{i}_{j}")
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        # rounding may take a diagonal below the variance that every statistic is allowed
        factor = F.sqrt(F.greatest(rest, F.lit(_FLOORS[_NAMES[i]] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
        centres = centres.withColumn(f"l_{i}_{j}", factor)
    return centres.select(*groups, *[f"m_{i}" for i in range(len(_NAMES))], *[f"l_{i}_{j}" for i, j in _PAIRS])


def _with_distance(rows: DataFrame, centres: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance to their group's centre.

    If a group has centres from several starts, each row comes once for each ``start``.
    """
    joined = rows.join(centres, groups)
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(_NAMES))), F.lit(0.0))
    return joined.select(*rows.columns, "start", distance.alias("distance"))


def _consistency(share: float) -> float:
    """What the covariance of the inner ``share`` of four-dimensional normal data is to be multiplied by."""
    low, high = 0.0, 200.0
    for _ in range(80):
        half = (low + high) / 4
        low, high = ((low + high) / 2, high) if 1 - exp(-half) * (1 + half) < share else (low, (low + high) / 2)
    return share / (1 - exp(-low / 2) * (1 + low / 2 + low * low / 8))


def _starts(rows: DataFrame, groups: list[str]) -> DataFrame:
    """First centres: medians, with the quartiles' distance as spread and three guesses at the correlations.

    These are none, those of values drawn in towards the median (by tanh), and those of
    directions from the median.  Outliers have little say in any of them.
    """
    places = range(len(_NAMES))
    quartiles = rows.groupBy(*groups).agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75], 200).alias(f"q_{i}") for i, name in enumerate(_NAMES)])
    middle = materialize(quartiles.select(*groups, *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in places], *[
        F.sqrt(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) + _FLOORS[_NAMES[i]] ** 2).alias(f"s_{i}")
        for i in places]), "quartiles")
    z = [(F.col(name) - F.col(f"m_{i}")) / F.col(f"s_{i}") for i, name in enumerate(_NAMES)]
    length = F.greatest(F.sqrt(sum((x * x for x in z), F.lit(0.0))), F.lit(1e-9))
    drawn_in = {"none": None, "tanh": [F.tanh(x) for x in z], "direction": [x / length for x in z]}
    moments = rows.join(middle, groups).groupBy(*groups).agg(*[
        F.avg(x[i] * x[j]).alias(f"{name}_{i}_{j}") for name, x in drawn_in.items() if x for i, j in _PAIRS])

    def covariance(name: str, i: int, j: int):
        spread = F.col(f"s_{i}") * F.col(f"s_{j}")
        if i == j or name == "none":
            return spread if i == j else F.lit(0.0)
        both = F.sqrt(F.col(f"{name}_{i}_{i}") * F.col(f"{name}_{j}_{j}"))
        return F.when(both > 0, spread * F.col(f"{name}_{i}_{j}") / both).otherwise(0.0)

    starts = F.array(*[F.struct(F.lit(name).alias("start"), *[covariance(name, i, j).alias(f"c_{i}_{j}") for i, j in _PAIRS])
                       for name in drawn_in])
    return _factored(middle.join(moments, groups).select(*groups, *[f"m_{i}" for i in places], F.inline(starts)),
                     [*groups, "start"])


def _concentrated(rows: DataFrame, centres: DataFrame, groups: list[str], share: float) -> DataFrame:
    """One concentration step for each start: mean and covariance of the ``share`` of each group nearest to its centre.

    Counts and moments are summed per group and distance class, so the nearest documents
    are found from a few hundred rows per group, and a hot group is summed where it lies.
    """
    x = [F.col(name) for name in _NAMES]
    distances, groups = _with_distance(rows, centres, groups), [*groups, "start"]
    classes = (distances
               .withColumn("class", F.floor(_BINS_PER_DOUBLING * F.log2(1 + F.col("distance"))))
               .groupBy(*groups, "class")
               .agg(F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s_{i}") for i in range(len(x))],
                    *[F.sum(x[i] * x[j]).alias(f"p_{i}_{j}") for i, j in _PAIRS]))
    group = Window.partitionBy(*groups)
    nearer = F.coalesce(F.sum("n").over(group.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inner = (classes.withColumns({"nearer": nearer, "all": F.sum("n").over(group)})
             .where(F.col("nearer") < share * F.col("all")).groupBy(*groups)
             .agg(F.sum("n").alias("n"), *[(F.sum(f"s_{i}") / F.sum("n")).alias(f"m_{i}") for i in range(len(x))],
                  *[(F.sum(f"p_{i}_{j}") / F.sum("n")).alias(f"p_{i}_{j}") for i, j in _PAIRS]))
    return _factored(inner.withColumns({
        f"c_{i}_{j}": (F.col(f"p_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) * _consistency(share)
        + (_FLOORS[_NAMES[i]] ** 2 if i == j else 0.0) for i, j in _PAIRS}), groups)


def robust_centres(rows: DataFrame, groups: list[str], share: float, steps: int) -> DataFrame:
    """The centre of each group by the minimum covariance determinant.

    Of the results of all starts, each after ``steps`` concentration steps, the one whose
    covariance has the smallest determinant is taken.  Centres are stored after each step:
    there are three per group, and Spark then knows whether they can be broadcast, so that
    a hot group needn't move to meet its centre.
    """
    centres = materialize(_starts(rows, groups), "centres")
    for _ in range(steps):
        centres = materialize(_concentrated(rows, centres, groups, share), "centres")
    log_determinant = sum((F.log(f"l_{i}_{i}") for i in range(len(_NAMES))), F.lit(0.0))
    found = [name for name in centres.columns if name not in groups]
    return materialize(centres.groupBy(*groups).agg(F.min_by(F.struct(*found), F.struct(log_determinant, F.col("start"))).alias("best"))
                       .select(*groups, "best.*"), "centres")


_FEW = "\0few"


def _peers(passed: DataFrame, groups: list[str], min_group: int) -> DataFrame:
    """For each group, the value of its last column under which it is compared.

    That is its own where it has ``min_group`` rows, one for all small groups that agree in
    the other columns where those have as many together, and ``_FEW`` otherwise.
    """
    small = F.when(F.col("count") < min_group, F.lit("\0small")).otherwise(F.col(groups[-1]))
    together = F.sum("count").over(Window.partitionBy(*groups[:-1], "peers"))
    return (passed.groupBy(*groups).count().withColumn("peers", small).withColumn("together", together)
            .select(*groups, "count", F.when(F.col("together") >= min_group, F.col("peers")).otherwise(_FEW).alias("peers")))


def quality_verdicts(docs: DataFrame, *, id_col: str = "doc_id", group_cols: tuple[str, ...] = ("lang", "source"),
                     min_words: int = 50, max_repeated_percent: int = 50, cutoff: float = 60.0,
                     inner_share: float = 0.5, steps: int = 3, min_group: int = 40) -> DataFrame:
    """The statistics of every row of ``docs`` with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated_percent`` percent of
    them in repeated windows; a null or empty text fails.  ``kept`` is false for those and
    where the squared Mahalanobis ``distance`` exceeds ``cutoff``, which normal data do
    less than once in a billion.  Null is a language or source like any other.  Groups of
    fewer than ``min_group`` documents that pass the base rules say too little about what
    is usual, so they are taken together, those of a language as one group; if that is
    still too small, they are compared with the documents of all languages.  Only where
    these are under ``min_group`` in the whole table is there nothing to compare with:
    ``distance`` is null and the base rules decide.  Repeated rows each
    get a verdict; other columns are ignored, whatever their names.
    """
    groups = [f"group_{i}" for i in range(len(group_cols))]
    named = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(g) for c, g in zip(group_cols, groups, strict=True)]
    stats = materialize(text_statistics(docs.select(F.col(id_col), *named, "text")), "statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    passed = stats.where(~failed)
    peers = materialize(_peers(passed, groups, min_group), "peers")
    grouped = passed.join(peers.drop("count"), groups).withColumn(groups[-1], F.col("peers")).drop("peers")
    rows = materialize(_transformed(grouped, groups), "transformed")

    def compared(asked: DataFrame, others: DataFrame) -> DataFrame:
        return _with_distance(asked, robust_centres(others, groups, inner_share, steps), groups) \
            .select(*stats.columns, "distance")

    few = F.col(groups[-1]) == _FEW
    result = compared(rows.where(~few), rows.where(~few))
    total, rest = peers.agg(F.sum("count"), F.count_if(F.col("peers") == _FEW)).first()
    if rest and total >= min_group:
        one_group = {group: F.lit("") for group in groups}
        result = result.unionByName(compared(rows.where(few).withColumns(one_group), rows.withColumns(one_group)))
    elif rest:
        result = result.unionByName(rows.where(few).select(*stats.columns, F.lit(None).cast("double").alias("distance")))
    others = stats.where(failed).withColumn("distance", F.lit(None).cast("double"))
    return result.unionByName(others).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"),
        "distance")
