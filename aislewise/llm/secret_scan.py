"""Finding credentials in text: known patterns, and tokens that pass for random. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.reuse import evaluate_once
from aislewise.llm.expressions import let, prefix_scan
from aislewise.llm.randomness import infer_encoding, p_value
from aislewise.sources.scratch import materialize

FALSE_DISCOVERY_RATE = 0.05

# Known forms of secrets: the pattern, and a group of it with the fewest characters that this group must have.
KNOWN_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Any run of 20 or more symbols of an encoding; in a shorter one, the tests couldn't tell anything.
_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
_KINDS = (*KNOWN_KINDS, RANDOM_KIND)
# P-values are rounded up to steps of 5%, down to 1e-13, so that a histogram of bounded size can rank all of them.
_BINS_PER_NAT = 20
_MAX_BIN = 600


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, each with ``kind``, ``start``, ``end`` and ``encoding``.

    Offsets count code points from 0, ends are exclusive, and spans are ordered by start, then kind. Each of the
    ``KNOWN_KINDS`` is matched on its own, leftmost first and without overlap, and is always reported.

    Every other long token that fits an encoding takes the tests of ``randomness``. Those that show structure are
    dismissed, and the rest are reported as ``random``. The tests' power grows with length, so the cut-off is chosen
    separately for each encoding and each doubling of length, by Benjamini and Hochberg's rule over the whole corpus:
    of the dismissed tokens, at most the share ``false_discovery_rate`` is expected to be random after all.

    The texts are read once, and no secret's value is stored or shuffled. A null or empty text has no spans, repeated
    rows get equal spans, a text of any length is scanned whole, other columns are ignored, and no documents give
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(
        *(_find_known_spans(text, kind) for kind in KNOWN_KINDS),
        _find_candidate_spans(text),
    )
    found = materialize(
        docs.select("doc_id", _drop_covered_spans(F.sort_array(spans)).alias("spans"))
    )
    cut_offs = _compute_fdr_cutoffs(
        found.select(F.inline("spans")).filter("step IS NOT NULL"), false_discovery_rate
    )

    def is_secret(span: Column) -> Column:
        return F.coalesce(
            span.step < F.try_element_at(cut_offs, span.stratum), F.lit(True)
        )

    def described(span: Column) -> Column:
        kind = F.lit(list(_KINDS))[span.kind].alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "encoding"))
        )

    return found.select(
        "doc_id",
        evaluate_once(F.transform(F.filter("spans", is_secret), described)).alias(
            "spans"
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    """Each match with its ``start``, ``end`` and ``value``. Ends are running sums of the gaps' and matches' lengths."""

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _build_span(
    match: Column, kind: str, encoding: Column | None = None, step: Column | None = None
) -> Column:
    """A span that sorts by start, then kind. A tested one has its ``stratum`` and the ``step`` of its p-value."""
    encoding = F.lit(encoding).cast("string")
    return F.struct(
        match.start.alias("start"),
        F.lit(_KINDS.index(kind)).alias("kind"),
        match.end.alias("end"),
        encoding.alias("encoding"),
        F.concat(
            encoding,
            F.lit("/"),
            F.floor(F.log2(match.end - match.start)).cast("string"),
        ).alias("stratum"),
        F.lit(step).cast("int").alias("step"),
    )


def _find_known_spans(text: Column, kind: str) -> Column:
    pattern, group, shortest = KNOWN_KINDS[kind]
    kept = F.filter(
        _extract_matches(text, pattern),
        lambda m: F.length(F.regexp_extract(m.value, pattern, group)) >= shortest,
    )
    return F.transform(kept, lambda match: _build_span(match, kind))


def _find_candidate_spans(text: Column) -> Column:
    def tested(match: Column, token: Column, encoding: Column) -> Column:
        # The logarithm of a p-value that underflows is null, which `least` passes over.
        step = F.least(
            F.floor(-_BINS_PER_NAT * F.log(p_value(token, encoding))), F.lit(_MAX_BIN)
        )
        return F.when(
            encoding.isNotNull(), _build_span(match, RANDOM_KIND, encoding, step)
        )

    def candidate(match: Column) -> Column:
        unpadded = F.substring_index(match.value, "=", 1)
        return let(
            unpadded,
            lambda token: let(
                infer_encoding(token), lambda encoding: tested(match, token, encoding)
            ),
        )

    return F.array_compact(
        F.transform(_extract_matches(text, _CANDIDATE_PATTERN), candidate)
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Sorted spans without the tested ones that lie inside a span of a known kind."""

    def uncovered(own: Column) -> Column:
        known_ends = F.transform(
            own, lambda span: F.when(span.step.isNull(), span.end).otherwise(0)
        )
        return let(
            prefix_scan(known_ends, F.greatest),
            lambda reach: F.filter(
                own, lambda span, i: span.step.isNull() | (span.end > reach[i])
            ),
        )

    return let(spans, uncovered)


def _compute_fdr_cutoffs(tested: DataFrame, rate: float) -> Column:
    """A map from each stratum, of which there are a few hundred at most, to the first step that is dismissed."""
    stratum = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(stratum)
    ranked = (
        tested.groupBy("stratum", "step").count().withColumn("bound", rate * rank_share)
    )
    passing = ranked.filter(F.exp(-F.col("step") / _BINS_PER_NAT) <= F.col("bound"))
    firsts = passing.groupBy("stratum").agg(F.min("step")).collect()
    return F.create_map(*(F.lit(value) for row in firsts for value in row)).cast(
        "map<string, int>"
    )
