"""Document fingerprints from closed syncmers over words.

A run of ``RUN`` words is an anchor if, of the hashes of all ``INNER``-word runs inside it, the
smallest is the first or the last. Whether a run is an anchor depends on its own words alone, so an
edit changes only the anchors it touches, and the others can be matched by their places. Short texts
have few such runs or none, so each of their words is an anchor too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN, INNER = 8, 2
#: Texts with fewer words are short. From 2 * (RUN - INNER) + 1 words on, a text always has an anchor
#: run; the lengths between have both kinds, so that texts on either side of a limit can be compared.
SHORT = 2 * RUN


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """Array of (at, hash): the word place and hash of each anchor of a text, in order.

    In a text with fewer than SHORT words, the words come first as anchors of their own. Only texts
    without words, and null, have none.
    """
    inner = RUN - INNER + 1
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    none = F.array().cast("array<struct<at:int,hash:bigint>>")

    def find(words: Column) -> Column:
        pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        runs = F.when(F.size(words) < RUN, none).otherwise(_let(pairs, among))
        return F.when(F.size(words) < SHORT, F.concat(single(words), runs)).otherwise(runs)

    def single(words: Column) -> Column:
        return F.filter(F.transform(words, lambda word, i: _anchor(i, F.when(word != "", F.xxhash64(word)))), lambda x: x.hash.isNotNull())

    def among(pairs: Column) -> Column:
        def edge(i: Column) -> Column:
            least = F.array_min(F.slice(pairs, i + 1, inner))
            return (least == F.get(pairs, i)) | (least == F.get(pairs, i + inner - 1))

        places = F.filter(F.sequence(F.lit(0), F.size(pairs) - inner), edge)
        return F.transform(places, lambda i: _anchor(i, F.xxhash64(*(F.get(pairs, i + j) for j in range(0, inner, INNER)))))

    return F.when(F.trim(spaced) == "", none).otherwise(_let(F.split(spaced, " "), find))


def _anchor(at: Column, value: Column) -> Column:
    return F.struct(at.alias("at"), value.alias("hash"))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors that two texts have in common, wherever these stand, 0 to 1; 1 if neither has any words."""
    common, every = F.size(F.array_intersect(a.hash, b.hash)), F.size(F.array_union(a.hash, b.hash))
    return F.when(every == 0, 1.0).otherwise(common / every)


def fingerprint(found: Column) -> Column:
    """The anchors' hashes in order, as text."""
    return F.array_join(F.transform(found.hash, lambda x: F.hex(x)), " ")


def compare_texts(rows: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """rows with ``anchors`` of text_col, and for each other text column its anchors and ``near_<name>``.

    ``others`` maps names to columns; the anchors of one are in ``<name>_anchors``.
    """
    rows = rows.withColumns({"anchors": anchors(F.col(text_col)), **{f"{n}_anchors": anchors(F.col(c)) for n, c in others.items()}})
    return rows.withColumns({f"near_{n}": likeness(F.col("anchors"), F.col(f"{n}_anchors")) for n in others})
