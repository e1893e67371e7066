"""Column expressions for parsing the Prometheus text exposition format.

``parse_samples`` parses a scrape body into an array of samples, and the other functions reduce that array. Each
scrape can therefore be processed within a single row, without a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import ColumnOrName

_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf(?:inity)?))"

# Groups: 1 and 2 are the metric and label text of a labelled sample, 3 is an unlabelled metric, 4 is the value.
# Labels end at the first closing brace, even within quotes. Any text after the value is ignored.
_SAMPLE_LINE = (
    r"(?s)\A[ \t]*+(?!#)"
    r"(?:([^{]*+)\{([^}]*+)\}[ \t]*+|([^{ \t]++)[ \t]++(?=[^{]*+\z))"
    rf"({_NUMBER})(?:[ \t].*+)?\z"
)

# Matches up to the next comma outside double quotes. An unclosed quote extends to the end of the string.
_LABEL_PAIR_PATTERN = r'(?:[^,"]++|"[^"]*+"?)++'


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t"))


def _to_double(number: Column) -> Column:
    # Signed NaN literals are the only well-formed numbers that Spark cannot cast.
    return F.coalesce(number.try_cast("double"), F.lit(float("nan")))


def parse_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity. Return null for anything else, such as ``1d`` or hexadecimal."""
    return F.when(text.rlike(rf"\A{_NUMBER}\z"), _to_double(text))


def _split_lines(body: ColumnOrName) -> Column:
    # Splitting on a literal character is several times faster than on a regex, and most bodies have no CR.
    body = F.coalesce(body, F.lit(""))
    return F.split(
        F.when(body.contains("\r"), F.regexp_replace(body, "\r\n?", "\n")).otherwise(
            body
        ),
        "\n",
    )


def has_sample(body: ColumnOrName) -> Column:
    """Return whether a scrape body contains any sample. Short-circuits on the first match."""
    return F.exists(_split_lines(body), lambda line: line.rlike(_SAMPLE_LINE))


def parse_samples(body: ColumnOrName, mentioning: Sequence[str] = ()) -> Column:
    """Parse a scrape body into ``array<struct<line_no, metric, label_text, value>>``, preserving line order.

    Blank lines, comments and lines without a well-formed value are skipped. A null body has no samples. If
    ``mentioning`` is non-empty, lines that contain none of its substrings are skipped without being parsed.
    """

    # Extract all three fields with one regex match per line. Newline is a safe delimiter, as no line contains one.
    def split_fields(line: Column, index: Column) -> Column:
        parts = F.split(F.regexp_replace(line, _SAMPLE_LINE, "$1$3\n$2\n$4"), "\n")
        if mentioning:
            parts = F.when(reduce(or_, map(line.contains, mentioning)), parts)
        return F.struct((index + 1).alias("line_no"), parts.alias("parts"))

    def to_sample(line: Column) -> Column:
        return F.struct(
            line["line_no"].alias("line_no"),
            _trim(line["parts"][0]).alias("metric"),
            line["parts"][1].alias("label_text"),
            _to_double(line["parts"][2]).alias("value"),
        )

    matched = F.filter(
        F.transform(_split_lines(body), split_fields),
        lambda line: F.size(line["parts"]) == 3,
    )
    return F.transform(matched, to_sample)


def parse_labels(label_text: ColumnOrName) -> Column:
    """Parse a sample's labels into ``array<struct<label_name, label_value>>``, preserving their order.

    Quoted commas are not treated as delimiters, and entries without an equals sign are dropped.
    """

    def to_pair(entry: Column) -> Column:
        value = _trim(F.substr(entry, F.instr(entry, "=") + 1))
        return F.struct(
            _trim(F.substring_index(entry, "=", 1)).alias("label_name"),
            F.btrim(value, F.lit('"')).alias("label_value"),
        )

    entries = F.regexp_extract_all(label_text, F.lit(_LABEL_PAIR_PATTERN), 0)
    return F.transform(F.filter(entries, lambda entry: entry.contains("=")), to_pair)


def deduplicate_labels(pairs: Column) -> Column:
    """Deduplicate ``parse_labels`` output by label name, keeping the last occurrence."""
    names = pairs["label_name"]

    def is_last(pair: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(pairs)), pair["label_name"]
        )

    return F.when(F.size(F.array_distinct(names)) == F.size(pairs), pairs).otherwise(
        F.filter(pairs, is_last)
    )


def label_value(pairs: Column, name: str) -> Column:
    """Return a label's value from ``parse_labels`` output, or null if it is absent."""
    return F.try_element_at(
        F.filter(pairs, lambda pair: pair["label_name"] == name), F.lit(-1)
    )["label_value"]


def device_id(pairs: Column) -> Column:
    """Return the GPU id from ``parse_labels`` output: the first non-empty value of ``UUID`` and ``uuid``."""
    ids = F.array(label_value(pairs, "UUID"), label_value(pairs, "uuid"))
    return F.get(F.filter(ids, lambda value: value != ""), 0)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark has no subexpression elimination in array functions."""
    return F.transform(F.array(value), func)[0]


def _extract_device_id(label_text: Column) -> Column:
    return _eval_once(parse_labels(label_text), device_id)


def device_count(samples: Column) -> Column:
    """Count distinct GPUs in a scrape. A GPU's samples usually share one label string, which is parsed only once."""
    ids = F.transform(F.array_distinct(samples["label_text"]), _extract_device_id)
    return F.size(F.array_distinct(F.array_compact(ids)))


def first_device(samples: Column) -> Column:
    """Return the first GPU id in a scrape, with samples grouped by metric in order of first appearance."""

    def with_id(sample: Column) -> Column:
        return F.struct(
            sample["metric"].alias("metric"),
            _extract_device_id(sample["label_text"]).alias("id"),
        )

    def get_first_id(candidates: Column) -> Column:
        metric = F.get(F.array_intersect(samples["metric"], candidates["metric"]), 0)
        return F.get(
            candidates, F.array_position(candidates["metric"], metric).cast("int") - 1
        )["id"]

    device_samples = F.filter(
        F.transform(samples, with_id), lambda sample: sample["id"].isNotNull()
    )
    # Fast path: the first sample almost always has a GPU id, so the rest can be skipped.
    return F.coalesce(
        _extract_device_id(F.get(samples, 0)["label_text"]),
        _eval_once(device_samples, get_first_id),
    )


def metric_first(samples: Column, metric: Column | str) -> Column:
    """Return the value of a metric's first series, even if it is 0 or NaN, or null if the metric is absent."""
    return F.get(samples, F.array_position(samples["metric"], metric).cast("int") - 1)[
        "value"
    ]


def metric_sum(samples: Column, metric: Column | str) -> Column:
    """Return the sum across a metric's series, or null if the metric is absent."""
    values = F.filter(samples, lambda sample: sample["metric"] == metric)["value"]
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda total, value: F.coalesce(total + value, value),
    )


def histogram_mean(total: Column, count: Column) -> Column:
    """Compute a histogram's mean from its ``_sum`` and ``_count``. Return 0 unless the count is positive."""
    return F.when(count > 0, F.try_divide(total, count)).otherwise(0.0)
