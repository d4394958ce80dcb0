"""Built-in column expressions over vectors and labels (JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9  # relative tolerance under which two scores count as tied


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_indicators(label, num_classes: int = 10, on: float = 1.0, off: float = -1.0) -> Column:
    """A vector of ``num_classes`` values, ``on`` at the label and ``off`` elsewhere."""
    lab = _col(label)
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda i: F.when(i == lab, F.lit(float(on))).otherwise(F.lit(float(off))),
    )


def indicator_positions(vec) -> Column:
    """1-based positions whose value is exactly 1.0, in increasing order."""
    marked = F.transform(_col(vec), lambda x, i: F.when(x == F.lit(1.0), i + 1))
    return F.array_compact(marked)


def positions_text(positions) -> Column:
    """Positions joined as text, each preceded by one space; empty when none."""
    p = _col(positions)
    return F.aggregate(p, F.lit(""), lambda acc, x: F.concat(acc, F.lit(" "), x.cast("string")))


def add_intercept(vec, value: float = 1.0) -> Column:
    """The vector with a constant appended last."""
    return F.array_append(_col(vec).cast("array<double>"), F.lit(float(value)))


def score_scale(scores) -> Column:
    """The row's largest absolute score: the scale that relative ties are measured against.

    Measuring against the top score alone would allow no tolerance when that
    score is 0, which happens exactly when identical images carry different
    labels and their classes tie at 0.
    """
    return F.array_max(F.transform(_col(scores), lambda x: F.abs(x)))


def top_class(scores) -> Column:
    """Index of the highest score; scores within 1e-9 (relative to the row's score scale) go to the lower index."""
    s = _col(scores)
    m = F.array_max(s)
    tol = F.lit(TIE_TOLERANCE) * score_scale(s)
    near = F.transform(s, lambda x: x >= m - tol)
    return (F.array_position(near, True) - 1).cast("int")


def label_rank(scores, label) -> Column:
    """0-based rank of the label's score among all scores, highest first.

    Scores equal within 1e-9 of the row's score scale rank the lower class index first, so a
    record is wrong at k exactly when its rank is k or more.
    """
    s = _col(scores)
    lab = _col(label)
    mine = F.element_at(s, lab + 1)
    tol = F.lit(TIE_TOLERANCE) * score_scale(s)

    def ahead(x, j):
        return (x > mine + tol) | ((F.abs(x - mine) <= tol) & (j < lab))

    return F.size(F.filter(s, ahead)).cast("int")


def unit_hash(key, value) -> Column:
    """A uniform number in (0, 1) from md5 of ``"{key}:{value}"``.

    (int(first 8 hex digits of the md5) + 0.5) / 2^32: the same rows are
    chosen at any partitioning, in Spark or in SQL elsewhere.
    """
    text = F.concat_ws(":", _col(key).cast("string"), _col(value).cast("string"))
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2**32))


def gray_image_data(image) -> Column:
    """Gray data of an image struct: 0.299*c0 + 0.587*c1 + 0.114*c2 per pixel.

    One-channel images pass through (as doubles).
    """
    img = _col(image)
    data = img["data"].cast("array<double>")
    hw = img["height"] * img["width"]
    three = F.transform(
        F.sequence(F.lit(0), hw - 1),
        lambda i: F.lit(0.299) * F.element_at(data, i * 3 + 1)
        + F.lit(0.587) * F.element_at(data, i * 3 + 2)
        + F.lit(0.114) * F.element_at(data, i * 3 + 3),
    )
    return F.when(img["channels"] == 1, data).otherwise(three)
