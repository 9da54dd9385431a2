"""Filter URLs by rules, and where no rule fits, by how much they resemble those that the rules allow or block.

Two character language models are learned, one from allowed and one from blocked URLs. Each is a variable-order Markov
model with Witten-Bell smoothing: a long context is trusted as far as it has been seen, and otherwise gives way to the
shorter ones. Everything here is built from SQL functions.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.frames import unique_column_name
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import keeps_only_result, materialize

ALLOW, BLOCK = "allow", "block"
_CLASSES = (ALLOW, BLOCK)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROB = 1 / 256
# Log ratios are summed as integers in this unit, so that a score does not depend on the order of its terms.
_UNITS_PER_NAT = 1e6
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-3


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """How results refer to the rule."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a URL with this host and path."""
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    order: int = 4,
    block_below: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``p_allow`` to every row.

    The longest rule that fits decides, and the earlier of two equally long ones. Any other URL is blocked if its
    calibrated chance of being an allowed one, ``p_allow``, is less than ``block_below``.

    A URL that is null or has no ``://`` has an empty host and path, and null is scored like the empty text. Repeated
    rows stay and are judged alike. If the rules give no example of one of the two classes, nothing can be learned:
    ``p_allow`` is null and only rules block. Columns of the names above are replaced and all others are kept. A URL
    of any length is scored whole, and no pages give no rows.
    """
    key = unique_column_name(pages, "address")
    judged = unique_column_name(pages, "judged")
    keyed = pages.withColumn(key, F.coalesce(F.col(url_col), F.lit("")))
    urls = _classify_urls(
        keyed.select(F.col(key).alias("url")).distinct(), rules, order, block_below
    )
    added = [name for name in urls.columns if name != "url"]
    joined = join_summary(
        keyed, urls.select(F.col("url").alias(key), F.struct(*added).alias(judged)), key
    )
    return joined.withColumns({name: F.col(judged)[name] for name in added}).drop(
        key, judged
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Give each ``url`` with its ``host``, ``path``, the ``rule`` that decides it and that rule's ``label``."""
    host = F.translate(
        F.regexp_extract("url", _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parts = urls.select(
        "url",
        host.alias("host"),
        F.regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
    )
    outcomes = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    decided = parts.withColumn(
        "outcome", F.coalesce(*outcomes, F.lit(None).cast("array<string>"))
    )
    return decided.select(
        "url",
        "host",
        "path",
        F.col("outcome")[0].alias("rule"),
        F.col("outcome")[1].alias("label"),
    )


def compute_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Learn both models from the rows with a ``label``, and evaluate them on each ``gram`` of any row's ``url``.

    A gram is a character with the ``order`` before it. ``log_ratio`` is the log-probability of that character under
    the allowed model less that under the blocked one, and ``uses`` is how often the gram occurs.
    """
    grams = materialize(
        urls.select("label", _explode_ngrams(order).alias("gram"))
        .groupBy("gram")
        .agg(
            F.count("*").alias("uses"),
            *(F.count_if(F.col("label") == name).alias(name) for name in _CLASSES),
        )
    )
    endings = grams.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    ).withColumn("ending", F.right("gram", "length"))
    counts = endings.groupBy("ending").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )
    # A context has a row for each character that follows it, so the alphabet bounds this window.
    context = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def evidence(name: str) -> Column:
        total = F.sum(name).over(context)
        kinds = F.count_if(F.col(name) > 0).over(context)
        return F.struct(
            F.col(name).alias("seen"), total.alias("total"), kinds.alias("kinds")
        ).alias(name)

    def probability(name: str) -> Column:
        def blend(shorter: Column, step: Column) -> Column:
            return F.coalesce(
                F.try_divide(step.seen + step.kinds * shorter, step.total + step.kinds),
                shorter,
            )

        return F.aggregate(F.col("steps")[name], F.lit(_UNSEEN_CHARACTER_PROB), blend)

    return (
        join_summary(
            endings.drop(*_CLASSES),
            counts.select("ending", *map(evidence, _CLASSES)),
            "ending",
        )
        .groupBy("gram", "uses")
        .agg(F.sort_array(F.collect_list(F.struct("length", *_CLASSES))).alias("steps"))
        .select(
            "gram",
            "uses",
            F.log(probability(ALLOW) / probability(BLOCK)).alias("log_ratio"),
        )
    )


def score_urls(
    urls: DataFrame, order: int, max_broadcast_grams: int = 100_000
) -> DataFrame:
    """For each ``url_id``, the ``score`` of its ``url``: the mean of :func:`log_ratios` per character, in nats.

    Grams such as ``https`` occur in every URL and would swamp one partition of a join. So those that make up at
    least one in ``max_broadcast_grams`` of all uses, of which there cannot be more than that, are broadcast. The
    others are joined by a shuffle, in which none can be a hot key.
    """
    model = materialize(compute_log_ratios(urls, order))
    is_common = (
        F.col("uses")
        >= (model.agg(F.sum("uses")).first()[0] or 0) / max_broadcast_grams
    )
    common = F.broadcast(model.filter(is_common))
    uses = urls.select("url_id", _explode_ngrams(order).alias("gram"))
    rare = uses.join(common, "gram", "left_anti").join(model.filter(~is_common), "gram")
    units = F.sum(F.rint(F.col("log_ratio") * _UNITS_PER_NAT).cast("long"))
    terms = uses.join(common, "gram").unionByName(rare)
    return terms.groupBy("url_id").agg(
        (units / F.count("*") / _UNITS_PER_NAT).alias("score")
    )


@keeps_only_result
def _classify_urls(
    urls: DataFrame, rules: Sequence[Rule], order: int, block_below: float
) -> DataFrame:
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    # A URL has a row for each character, so those carry a number in its place. It is stored once and never redrawn.
    numbered = {"url_id": F.monotonically_increasing_id(), "held_out": is_held_out}
    ruled = materialize(apply_rules(urls, rules).withColumns(numbered))
    training = ruled.withColumn("label", F.when(~F.col("held_out"), F.col("label")))
    scored = materialize(ruled.join(score_urls(training, order), "url_id"))
    by_model = F.when(F.col("p_allow") < block_below, BLOCK).otherwise(ALLOW)
    return scored.withColumn("p_allow", _calibrated_allow_probability(scored)).select(
        "url",
        "host",
        "path",
        "rule",
        F.coalesce("label", by_model).alias("verdict"),
        "score",
        "p_allow",
    )


def _calibrated_allow_probability(scored: DataFrame) -> Column:
    """The chance that a ``score`` is an allowed URL's, if the held-out scores of both classes are normal.

    The classes count as equally likely, since their shares only reflect which rules were written. Where too few
    URLs are held out to tell them apart, the score itself serves as the log-odds.
    """
    held_out = F.when(F.col("held_out"), F.col("score"))
    summary = scored.groupBy("label").agg(
        F.count_if(~F.col("held_out")).alias("learned"),
        F.avg(held_out).alias("mean"),
        F.var_pop(held_out).alias("var"),
    )
    classes = {row.label: row for row in summary.collect() if row.learned}
    if not all(name in classes for name in _CLASSES):
        return F.lit(None).cast("double")
    allowed, blocked = classes[ALLOW], classes[BLOCK]
    log_odds = F.col("score")
    if None not in (allowed.mean, blocked.mean) and allowed.mean > blocked.mean:
        slope = (allowed.mean - blocked.mean) / max(
            (allowed.var + blocked.var) / 2, _MIN_VARIANCE
        )
        log_odds = slope * (log_odds - (allowed.mean + blocked.mean) / 2)
    return 1 / (1 + F.exp(-log_odds))


def _explode_ngrams(order: int) -> Column:
    """One row for each character of ``url`` and for its end. A look-ahead finds them all in a single scan."""
    padded = F.concat(F.lit(_START * order), F.col("url"), F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )
