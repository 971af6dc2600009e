"""SQL access to tagging and expansion: scalar functions, a table function, a view.

``register(spark, model, spellings)`` adds to the session catalog

* ``parse_address(text)`` -> ``map<string,string>``, the components keyed by
  label (a repeated label keeps its later run);
* ``address_house_number``, ``address_road``, ``address_unit``,
  ``address_city``, ``address_state``, ``address_postcode`` and
  ``address_country`` (text) -> ``string``, one component or NULL;
* ``expand_address(text)`` -> ``array<string>``, the sorted normalised
  spellings, at most 256 (registered when ``spellings`` is given);
* ``address_components(text)`` -> an array of ``(pos, label, value)``, the components
  in the order of the text;
* ``parse_address_components(text)``, a table function returning these as rows, usable
  as ``FROM t, LATERAL parse_address_components(t.addr_text)`` or with a constant.
  It is a SQL function over ``address_components``, so Spark merges it into the query
  and whole batches of the table are decoded at once;
* ``address_labels``, a temporary view of the 20 labels, and ``address_labels()``,
  a table function with the same rows (``register_labels`` adds only these two).

NULL text gives NULL (no rows from the table function); text without letters
or digits gives an empty map or list and NULL components.

The scalar functions are Arrow-batched: each batch of texts is decoded at
once with the broadcast model.  They serve SQL users; each call parses its
own argument, so a query calling several extractors parses a text several
times.  The DataFrame jobs (``operators.decode.tag`` with the component views,
``operators.expand.expand``) parse or expand once per row and are the path for
large tables; both give the same values for the same text, model and
dictionary.

A dictionary too large for ``expand_address`` is joined instead: ``expansion_view``
offers the spellings of a table's addresses as a view.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf, udtf

from placewise.functions.labels import LABELS, address_labels
from placewise.functions.text import py_normalize, py_tokens
from placewise.operators.decode import HmmModel, tag_batch
from placewise.operators.expand import CAP, expand, in_small_batches, smallest_spellings

# Components with a scalar extractor of their own, ``address_<label>``.
EXTRACTED_LABELS = ("house_number", "road", "unit", "city", "state", "postcode", "country")


_TOKEN_AND_GAP = regex.compile(r"([\p{L}\p{M}\p{N}]+)([^\p{L}\p{M}\p{N}]*)")


def raw_tokens(text: str) -> tuple[list[str], list[bool]]:
    """Python twin of ``operators.tagger.tokens_and_commas`` for one text."""
    pairs = _TOKEN_AND_GAP.findall(py_normalize(text))
    return [t for t, _ in pairs], [g.startswith(",") for _, g in pairs]


def tagged_texts(model, texts: list) -> list:
    """Component lists for a batch of texts; NULL stays NULL."""
    found = [(None, None) if t is None else raw_tokens(t) for t in texts]
    return tag_batch(model, [tokens for tokens, _ in found], [commas for _, commas in found])


def parse_texts(model, texts: list) -> list:
    """Component maps for a batch of texts (NULL stays NULL; later runs win)."""
    return [None if p is None else {c["label"]: c["value"] for c in p} for p in tagged_texts(model, texts)]


def py_expansions(text: str | None, spellings: dict[str, list[str]], cap: int = CAP) -> list | None:
    """Sorted distinct spellings of one text, the first ``cap`` of them."""
    toks = py_tokens(text)
    if toks is None:
        return None
    alts = [sorted({t, *spellings.get(t, [])}) for t in toks]
    return smallest_spellings(alts, cap)


def _extractor(bc, label: str):
    @pandas_udf(T.StringType())
    def extract(texts: pd.Series) -> pd.Series:
        maps = parse_texts(bc.value, texts.tolist())
        return pd.Series([None if m is None else m.get(label) for m in maps], dtype=object)

    return extract


def register_labels(spark: SparkSession) -> None:
    """Add the label vocabulary to the session catalog, as a view and a table function."""

    @udtf(returnType="label: string")
    class AddressLabels:
        def eval(self):
            for label in LABELS:
                yield (label,)

    spark.udtf.register("address_labels", AddressLabels)
    address_labels(spark).createOrReplaceTempView("address_labels")


def register(
    spark: SparkSession,
    model,
    spellings: dict[str, list[str]] | None = None,
) -> None:
    """Add the SQL functions and the label view to the session catalog.

    ``model`` is a tagger, or the model tables of the first one.
    """
    bc = spark.sparkContext.broadcast(HmmModel(model) if isinstance(model, dict) else model)

    @pandas_udf(T.MapType(T.StringType(), T.StringType()))
    def parse_address(texts: pd.Series) -> pd.Series:
        return pd.Series(parse_texts(bc.value, texts.tolist()), dtype=object)

    spark.udf.register("parse_address", parse_address)
    for label in EXTRACTED_LABELS:
        spark.udf.register(f"address_{label}", _extractor(bc, label))

    if spellings is not None:
        dict_bc = spark.sparkContext.broadcast(spellings)

        @arrow_udf(T.ArrayType(T.StringType()))
        def expand_address(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            d = dict_bc.value
            for texts in batches:
                yield from in_small_batches(py_expansions(t, d) for t in texts.to_pylist())

        spark.udf.register("expand_address", expand_address)

    @pandas_udf("array<struct<pos: int, label: string, value: string>>")
    def address_components(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [None if p is None else [{"pos": i, **c} for i, c in enumerate(p)] for p in tagged_texts(bc.value, texts.tolist())],
            dtype=object,
        )

    spark.udf.register("address_components", address_components)
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION parse_address_components(address STRING)
        RETURNS TABLE (pos INT, label STRING, value STRING)
        RETURN SELECT pos, label, value FROM inline(address_components(address))
        """
    )
    register_labels(spark)


def expansion_view(addresses: DataFrame, text: str, key: str, clean_dict: DataFrame, name: str) -> None:
    """Create the view ``name``: ``addresses`` with the ``expansions`` of ``text``.

    The dictionary may have any size.  ``key`` must identify the rows.
    """
    expand(addresses, text, clean_dict, key).drop("expansions_truncated", "full_count").createOrReplaceTempView(name)
