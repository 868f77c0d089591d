"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every text is reduced to a few counts. Texts that break a fixed limit are rejected. The others
become vectors of variance-stabilised shares, and each (language, source) group gets a
minimum-covariance-determinant estimate. Concentration steps refit mean and covariance to the
three quarters of the group that lie closest to the previous fit, so junk cannot widen the
estimate that should expose it. They begin from the group's medians and from several small random
subsets; the fit with the smallest determinant counts. Rows far from their group's centre are rejected.

The same is done for each language and for all rows. A group's estimate is drawn towards that of its
language, and this one towards that of all rows, as if the wider one held ``PRIOR_ROWS`` more rows. So a
few rows are judged by what is usual around them and a large group by its own habits, without a size limit between.

Only DataFrame functions run here. The counts are written once; each step then aggregates that
narrow table with map-side partial results, and joins rows only with written tables of one row per
group, so a hot source costs no more than any other.

Defined results for odd rows: null and empty texts have zero counts and fail the limits; null
languages and sources are groups of their own; repeated rows each give a row and count each time;
texts may be of any length; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored

PRIOR_ROWS = 200
CORE_SHARE = 0.75
STEPS = 3
#: Random starting subsets per group, beside its medians, and the rows that each is expected to hold.
DRAWN_STARTS, DRAWN_ROWS = 3, 30
#: Chi-squared quantile of a clean row in a million, and the median, for five statistics.
CUTOFF, MEDIAN = 36.0, 4.351
#: Least standard deviation of each statistic: the effect of one odd line in a short text. For
#: repeated words it lets a repeated passage pass, but not a third of a text where others repeat nothing.
FLOORS = [0.05, 0.05, 0.05, 0.1, 0.05]
_SPACES = " \t\n\u000b\f\r"
_X = ["x0", "x1", "x2", "x3", "x4"]
_PAIRS = [(i, j) for i in range(5) for j in range(i + 1)]
_MEANS = [f"m{i}" for i in range(5)]
_COVARIANCES = [f"c{i}{j}" for i, j in _PAIRS]


def _count_of(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every text.

    n_words, word_chars, n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words in 3-word windows that occur twice or more), and
    n_capitals and n_shouts (``!`` and ``?``).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda s: F.length(F.translate(s, _SPACES, "")) > 0)
    counted = rows.select(
        "doc_id",
        "lang",
        "source",
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        _count_of("text", _SPACES).alias("spaces"),
        F.length("text").cast("long").alias("chars"),
        _count_of("text", "#*$%&|<>").alias("n_symbols"),
        F.transform(lines, lambda s: F.xxhash64(s)).alias("lines"),
        _count_of("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _count_of("text", "!?").alias("n_shouts"),
    )
    starts = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    at = lambda i: F.get("words", i)
    windows = F.array_sort(F.transform(starts, lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("h"), i.alias("i"))))
    same = lambda w, i: F.get("windows", i)["h"] == w["h"]
    repeated = F.filter("windows", lambda w, i: F.coalesce(same(w, i - 1), F.lit(False)) | F.coalesce(same(w, i + 1), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return counted.withColumn("windows", windows).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        (F.col("chars") - F.col("spaces")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        "n_capitals",
        "n_shouts",
    )


def _share(part: str, whole: str) -> Column:
    """Variance-stabilised share of two counts."""
    return F.asin(F.sqrt(F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))))


def _groups() -> Column:
    """The groups a row counts in: its language and source, its language, and all rows."""
    name = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.array(name("lang", "source"), name("lang"), F.lit("all"))


def _moments(rows: DataFrame, *keys: str) -> DataFrame:
    """Means and covariances of the statistics."""
    return rows.groupBy(*keys).agg(
        *[F.avg(x).alias(m) for x, m in zip(_X, _MEANS, strict=True)],
        *[F.coalesce(F.covar_pop(_X[i], _X[j]), F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS],
    )


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariance, each statistic having its least deviation."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOORS[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}"))
    return moments


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the centre of each fit of the row's group."""
    out = rows.join(fit.drop(*_COVARIANCES), "group")
    kept = [*rows.columns, *(c for c in fit.columns if c == "start")]
    for i, x in enumerate(_X):
        rest = F.col(x) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("distance", sum((F.col(f"z{i}") ** 2 for i in range(5)), F.lit(0.0))).select(*kept, "distance")


def robust_moments(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``group``: its size ``n``, means and covariances.

    ``rows`` holds ``doc_id``, ``group`` and the statistics ``x0`` to ``x4``.
    """
    middle = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(x, 0.5).alias(m) for x, m in zip(_X, _MEANS, strict=True)]
    )
    middle = stored(middle, "group-medians")
    unit = {f"{kind}{i}{j}": F.lit(float(i == j)) for kind in "cl" for i, j in _PAIRS}
    draw = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 32)) * F.col("n") < DRAWN_ROWS * 2.0**32
    starts = F.explode(F.sequence(F.lit(1), F.lit(DRAWN_STARTS))).alias("start")
    drawn = rows.join(middle.select("group", "n"), "group").select("*", starts).where(draw)
    fit = middle.drop("n").withColumn("start", F.lit(0)).withColumns(unit).unionByName(_factored(_moments(drawn, "group", "start")))
    fit = stored(fit, "quality-fit")
    for _ in range(STEPS):
        measured = _distances(rows, fit)
        core = stored(measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE_SHARE).alias("core")), "quality-core")
        fit = stored(_factored(_moments(measured.join(core, ["group", "start"]).where("distance <= core"), "group", "start")), "quality-fit")
    size = sum((F.log(f"l{i}{i}") for i in range(5)), F.lit(0.0))
    best = fit.groupBy("group").agg(F.min(F.struct(size.alias("determinant"), "start", *_MEANS, *_COVARIANCES)).alias("best"))
    return best.select("group", "best.*").drop("determinant", "start").join(middle.select("group", "n"), "group")


def _weight(n: Column) -> Column:
    """How much a group of ``n`` rows counts against the wider group."""
    return n / (n + PRIOR_ROWS)


def _drawn_together(groups: DataFrame, moments: DataFrame) -> DataFrame:
    """Each group's moments mixed with those of its wider groups. ``groups`` holds the arrays of :func:`_groups`."""
    own = moments.select([F.col(c).alias(f"own_{c}") for c in moments.columns])
    mixed = groups.join(moments, F.col("groups")[2] == F.col("group"))
    for i in (1, 0):
        mixed = mixed.join(own, F.col("groups")[i] == F.col("own_group")).withColumn("w", _weight(F.col("own_n")))
        away = [F.col(f"own_{m}") - F.col(m) for m in _MEANS]
        # The covariance of a mixture also holds the distance between the two centres.
        covariance = lambda c, i, j: F.col("w") * F.col(f"own_{c}") + (1 - F.col("w")) * (F.col(c) + F.col("w") * away[i] * away[j])
        mixed = mixed.select(
            "groups", *[(F.col(m) + F.col("w") * d).alias(m) for m, d in zip(_MEANS, away, strict=True)],
            *[covariance(c, i, j).alias(c) for c, (i, j) in zip(_COVARIANCES, _PAIRS, strict=True)],
        )
    return mixed.select(F.col("groups")[0].alias("group"), *_MEANS, *_COVARIANCES)


def judge_quality(docs: DataFrame) -> DataFrame:
    """``text_counts`` with ``base_failed`` (a fixed limit broken), ``distance`` and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = text_counts(docs).withColumns(
        {
            "base_failed": failed,
            "x0": _share("n_symbols", "word_chars"),
            "x1": _share("n_capitals", "word_chars"),
            "x2": _share("n_shouts", "word_chars"),
            "x3": _share("n_repeat_words", "n_words"),
            "x4": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        }
    )
    counts = stored(counts, "text-counts")
    rows = counts.where("not base_failed").withColumn("groups", _groups())
    moments = stored(robust_moments(rows.select("doc_id", *_X, F.explode("groups").alias("group"))), "group-moments")
    groups = rows.select("groups").distinct()
    fit = stored(_factored(_drawn_together(groups, moments)), "quality-fit")
    measured = _distances(rows.withColumn("group", F.col("groups")[0]), fit)
    # The core understates the spread; the median distance among clean rows sets the scale.
    spread = F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN, F.lit(1.0)).alias("spread")
    spreads = measured.select("distance", F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("n"), spread)
    spreads = stored(spreads, "group-spreads")
    scale = groups
    for i in range(3):
        own = spreads.select(F.col("group").alias(f"group{i}"), F.col("spread").alias(f"spread{i}"), _weight(F.col("n")).alias(f"w{i}"))
        scale = scale.join(own, F.col("groups")[i] == F.col(f"group{i}"))
    mix = lambda i, wider: F.col(f"w{i}") * F.col(f"spread{i}") + (1 - F.col(f"w{i}")) * wider
    scale = stored(scale.select(F.col("groups")[0].alias("group"), mix(0, mix(1, F.col("spread2"))).alias("scale")), "group-scales")
    passed = measured.join(scale, "group").withColumn("kept", F.col("distance") <= CUTOFF * F.col("scale"))
    limits = counts.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = [c for c in counts.columns if c not in _X] + ["distance", "kept"]
    return passed.select(columns).unionByName(limits.select(columns))
