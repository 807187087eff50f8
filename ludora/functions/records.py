"""Decoding of catalog records carried as JSON text (message values, crawl replies).

Record fields map to catalog columns by name (``appid`` to ``app_id``). String
fields decode normally; requirement and platform values that are objects or
arrays keep their exact raw JSON text, spacing and escapes included, because
the feature job tokenizes that text. Spark's JSON readers re-serialize nested
values, so the raw spans come from a small Arrow-batched helper that walks the
top level of each record with Python's JSON scanner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludora.functions import json as js
from ludora.sources.tables import CATALOG_RECORD_FIELDS

RAW_TEXT_FIELDS = ["pc_requirements", "linux_requirements", "mac_requirements", "platforms"]

_RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_TEXT_FIELDS])

# The record as a JSON document: catalog columns by name, with the app id under "appid".
RECORD_JSON_SCHEMA = T.StructType([T.StructField("appid", T.LongType())] + CATALOG_RECORD_FIELDS)


def _raw_field_udf():
    import pandas as pd

    fields = list(RAW_TEXT_FIELDS)

    def extract(texts, paths):
        import json

        decoder = json.JSONDecoder()
        ws = " \t\n\r"

        def members(text):
            """Yield (key, raw value text) for each member of a top-level JSON object."""
            i, n = 0, len(text)
            while i < n and text[i] in ws:
                i += 1
            if i >= n or text[i] != "{":
                return
            i += 1
            while i < n:
                while i < n and text[i] in ws + ",":
                    i += 1
                if i >= n or text[i] == "}":
                    return
                key, i = decoder.raw_decode(text, i)
                while i < n and text[i] in ws + ":":
                    i += 1
                _, end = decoder.raw_decode(text, i)
                yield key, text[i:end]
                i = end

        rows = []
        for text, path in zip(texts, paths):
            found = {}
            try:
                for step in [] if path is None else list(path):
                    text = dict(members(text)).get(step) if isinstance(text, str) else None
                if isinstance(text, str):
                    for key, raw in members(text):
                        if key in fields and raw[:1] in ("{", "["):
                            found[key] = raw
            except ValueError:
                found = {}
            rows.append({k: found.get(k) for k in fields})
        return pd.DataFrame(rows, columns=fields)

    extract.__annotations__ = {"texts": pd.Series, "paths": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(extract, _RAW_SCHEMA)


def _exact_text_udf():
    import pandas as pd

    def members(text, scan):
        """(key or None, raw value text) of each member of a JSON object or element of an array."""
        i, keyed = 1, text[0] == "{"
        while True:
            while text[i] in " \t\n\r,":
                i += 1
            if text[i] in "]}":
                return
            key = None
            if keyed:
                key, i = scan(text, i)
                while text[i] in " \t\n\r:":
                    i += 1
            _, end = scan(text, i)
            yield key, text[i:end]
            i = end

    def fitted(raw, kind, scan):
        """The value as the declared type takes it: other types become their own text where text is declared, else null."""
        if kind == "string":
            return scan(raw, 0)[0] if raw[0] == '"' else None if raw == "null" else raw
        if isinstance(kind, dict):
            if raw[0] != "{":
                return None
            found = dict(members(raw, scan))
            return {name: fitted(found[name], k, scan) for name, k in kind.items() if name in found}
        if isinstance(kind, list):
            return [fitted(value, kind[0], scan) for _, value in members(raw, scan)] if raw[0] == "[" else None
        value = scan(raw, 0)[0] if raw[0] not in '"[{' else None
        return value if type(value) is kind and (kind is bool or abs(value) < 1 << 63) else None

    def described(kind):
        if isinstance(kind, T.StructType):
            return {f.name: described(f.dataType) for f in kind.fields}
        if isinstance(kind, T.ArrayType):
            return [described(kind.elementType)]
        return {T.StringType: "string", T.LongType: int, T.BooleanType: bool}[type(kind)]

    record = described(RECORD_JSON_SCHEMA)

    def exact(texts, paths):
        import json

        scan = json.JSONDecoder().raw_decode
        found = []
        for text, path in zip(texts, paths):
            text = text and text.strip(" \t\n\r")
            for step in [] if path is None else path:
                text = dict(members(text, scan)).get(step) if text else None
            found.append(json.dumps(fitted(text, record, scan)) if text else None)
        return pd.Series(found)

    exact.__annotations__ = {"texts": pd.Series, "paths": pd.Series, "return": pd.Series}
    return F.pandas_udf(exact, "string")


def exact_columns(text: Column, path: Column | None = None) -> list[Column]:
    """The catalog record columns of valid record text, every field as written.

    With ``path``, an array of member names, the record is the value there inside ``text``.

    Where text is declared, a JSON string gives its text and any other value its
    own JSON text, spacing included, inside arrays and structs as well. Values
    of another type than declared are null.
    """
    steps = path if path is not None else F.lit(None).cast("array<string>")
    record = F.from_json(_exact_text_udf()(text, steps), RECORD_JSON_SCHEMA)
    return [record[field.name].alias(field.name) for field in CATALOG_RECORD_FIELDS]


def raw_fields(text: Column, path: Column | None = None) -> Column:
    """Struct of the raw JSON text of object- or array-valued requirement/platform fields of the
    record at ``path`` (an array of member names) inside ``text``, or of ``text`` itself."""
    steps = path if path is not None else F.lit(None).cast("array<string>")
    return _raw_field_udf()(text, steps)


def is_record(text: Column) -> Column:
    """Decodable: JSON whose top level is an object with an integer ``appid``."""
    v = js.parse(text)
    return js.is_object(v) & js.integer_value(js.at(v, "$.appid")).isNotNull()


def catalog_columns(text: Column, raw_source: Column | None = None, path: Column | None = None) -> list[Column]:
    """The catalog record columns (without app id and crawl time) decoded from record text.
    Raw requirement and platform text comes from ``raw_source`` at ``path`` when the record
    text itself is not the original (for instance a re-serialized reply)."""
    rec = F.from_json(text, RECORD_JSON_SCHEMA)
    raw = raw_fields(text if raw_source is None else raw_source, path)
    cols = []
    for field in CATALOG_RECORD_FIELDS:
        value = rec[field.name]
        if field.name in RAW_TEXT_FIELDS:
            value = F.coalesce(raw[field.name], value)
        cols.append(value.alias(field.name))
    return cols
