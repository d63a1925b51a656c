"""Scoring requests: decode JSON and CSV bodies, classify rejections, encode responses.

Every request row is handled on its own, inside one projection: the body is
parsed (JSON through Spark's ``VARIANT`` type, CSV through ``split``), validated
and turned into an array of feature structs in body order.  The forest scores
that array and encoding turns it back into text, so answering a request needs no
shuffle, and a request with thousands of rows stays one row.

JSON shapes accepted (names exactly the nine features, every value a number):
a list of records; an object of equal-length column lists; an object of columns
keyed '0'..'n-1'; a list of positional rows of nine values in feature order.
CSV: a header naming the nine features in any order, then at least one line of
nine numbers; lines split on '\\n', fields on ','.

Rejection reasons, first failing check wins: ``content_type``, ``empty_body``,
``malformed`` (invalid JSON, another shape, ragged columns, or a CSV without a
header and a data line of matching width), ``features`` (wrong names or a
non-numeric value) and, for JSON, ``accept``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The forecaster's features, in model order.
FEATURES = ["month", "day", "day_of_week", "lag_1", "lag_2", "lag_3", "lag_4", "lag_5",
            "rolling_mean"]
JSON_TYPE = "application/json"
CSV_TYPE = "text/csv"
KINDS = ("json", "csv")

ROW_TYPE = "struct<" + ",".join(f"{f}:double" for f in FEATURES) + ">"
_SORTED_NAMES = "array(" + ",".join(f"'{f}'" for f in sorted(FEATURES)) + ")"
_NUMERIC_VARIANT = "'^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$'"
_CSV_NUMBER = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z'"


def _num(x: str) -> str:
    return f"coalesce(schema_of_variant({x}) rlike {_NUMERIC_VARIANT}, false)"


def _row_from(get: Callable[[str, int], str]) -> str:
    return "named_struct(" + ", ".join(
        f"'{f}', {get(f, i)}" for i, f in enumerate(FEATURES)) + ")"


# --- JSON ---------------------------------------------------------------------------

def _json_stages() -> list[dict[str, str]]:
    """Successive projections that describe a JSON body (each name computed once).

    ``_v`` is the parsed body; ``_list``/``_obj`` its top level; ``_elems_*`` the
    elements of a list or the columns of an object as maps or arrays; ``_shape`` and
    ``_n`` the recognised shape and row count (null when ragged); ``_jproblem`` the
    first problem and ``_jrows`` the decoded feature rows.
    """
    num = _num("x")
    stage1 = {
        "_list": "try_variant_get(_v, '$', 'array<variant>')",
        "_obj": "try_variant_get(_v, '$', 'map<string,variant>')",
    }
    stage2 = {
        "_rec": "transform(_list, e -> try_variant_get(e, '$', 'map<string,variant>'))",
        "_cols": "transform(map_values(_obj), c -> try_variant_get(c, '$', 'array<variant>'))",
    }
    # The second reading of a list or object is cast only when the first one fails.
    stage2b = {
        "_pos": "CASE WHEN NOT forall(_rec, m -> m IS NOT NULL) "
                "THEN transform(_list, e -> try_variant_get(e, '$', 'array<variant>')) END",
        "_keyed": "CASE WHEN NOT forall(_cols, a -> a IS NOT NULL) "
                  "THEN transform(map_values(_obj), c -> try_variant_get(c, '$', "
                  "'map<string,variant>')) END",
    }
    stage3 = {"_shape": """CASE
      WHEN _list IS NOT NULL AND size(_list) > 0 THEN CASE
        WHEN forall(_rec, m -> m IS NOT NULL) THEN 'records'
        WHEN forall(_pos, a -> a IS NOT NULL) THEN 'positional' END
      WHEN _obj IS NOT NULL AND size(_obj) > 0 THEN CASE
        WHEN forall(_cols, a -> a IS NOT NULL) THEN 'columns'
        WHEN forall(_keyed, m -> m IS NOT NULL) THEN 'keyed' END
    END"""}
    stage4 = {"_widths": """CASE _shape
      WHEN 'positional' THEN array_distinct(transform(_pos, a -> size(a)))
      WHEN 'columns' THEN array_distinct(transform(_cols, a -> size(a)))
      WHEN 'keyed' THEN array_distinct(transform(_keyed, m -> size(m))) END"""}
    keyed_ok = ("forall(_keyed, m -> array_sort(map_keys(m)) = "
                "array_sort(transform(sequence(0, size(m) - 1), i -> cast(i as string))))")
    stage5 = {"_n": f"""CASE _shape
      WHEN 'records' THEN size(_list)
      WHEN 'positional' THEN IF(size(_widths) = 1, size(_list), NULL)
      WHEN 'columns' THEN IF(size(_widths) = 1 AND _widths[0] > 0, _widths[0], NULL)
      WHEN 'keyed' THEN IF(size(_widths) = 1 AND _widths[0] > 0 AND {keyed_ok},
                            _widths[0], NULL) END"""}
    names_ok = f"""CASE _shape
      WHEN 'records' THEN forall(_rec, m -> array_sort(map_keys(m)) = {_SORTED_NAMES})
      WHEN 'positional' THEN _widths[0] = {len(FEATURES)}
      ELSE array_sort(map_keys(_obj)) = {_SORTED_NAMES} END"""
    values_ok = f"""CASE _shape
      WHEN 'records' THEN forall(_rec, m -> forall(map_values(m), x -> {num}))
      WHEN 'positional' THEN forall(_pos, a -> forall(a, x -> {num}))
      WHEN 'columns' THEN forall(_cols, a -> forall(a, x -> {num}))
      WHEN 'keyed' THEN forall(_keyed, m -> forall(map_values(m), x -> {num})) END"""
    stage6 = {"_jproblem": f"""CASE WHEN _shape IS NULL OR _n IS NULL THEN 'malformed'
      WHEN NOT ({names_ok}) OR NOT ({values_ok}) THEN 'features' END"""}

    def rec_get(f, i):
        return f"try_variant_get(m['{f}'], '$', 'double')"

    def pos_get(f, i):
        return f"try_variant_get(a[{i}], '$', 'double')"

    def col_get(f, i):
        return f"_colvals.{f}[i]"

    def keyed_get(f, i):
        return f"_keyvals.{f}[cast(i as string)]"

    stage_values = {
        "_colvals": "CASE WHEN _jproblem IS NULL AND _shape = 'columns' THEN named_struct("
                    + ", ".join(f"'{f}', try_variant_get(_obj['{f}'], '$', 'array<double>')"
                                for f in FEATURES) + ") END",
        "_keyvals": "CASE WHEN _jproblem IS NULL AND _shape = 'keyed' THEN named_struct("
                    + ", ".join(f"'{f}', try_variant_get(_obj['{f}'], '$', 'map<string,double>')"
                                for f in FEATURES) + ") END",
    }

    stage7 = {"_jrows": f"""CASE WHEN _jproblem IS NULL THEN CASE _shape
      WHEN 'records' THEN transform(_rec, m -> {_row_from(rec_get)})
      WHEN 'positional' THEN transform(_pos, a -> {_row_from(pos_get)})
      WHEN 'columns' THEN transform(sequence(0, _n - 1), i -> {_row_from(col_get)})
      WHEN 'keyed' THEN transform(sequence(0, _n - 1), i -> {_row_from(keyed_get)}) END END"""}
    return [stage1, stage2, stage2b, stage3, stage4, stage5, stage6, stage_values, stage7]


# --- CSV ----------------------------------------------------------------------------

def _csv_stages() -> list[dict[str, str]]:
    """Successive projections describing a CSV body: header, data lines, problem, rows."""
    stage1 = {"_lines": "split(body, '\\n')"}
    stage2 = {"_header": "split(_lines[0], ',')",
              "_data": "transform(slice(_lines, 2, greatest(size(_lines) - 1, 0)), "
                       "l -> split(l, ','))"}
    stage3 = {"_cproblem": f"""CASE
      WHEN size(_lines) < 2 OR NOT forall(_data, f -> size(f) = size(_header)) THEN 'malformed'
      WHEN array_sort(_header) <> {_SORTED_NAMES}
        OR NOT forall(_data, f -> forall(f, x -> trim(x) rlike {_CSV_NUMBER}))
      THEN 'features' END"""}
    stage4 = {"_at": "transform(array(" + ", ".join(f"'{f}'" for f in FEATURES)
              + "), n -> array_position(_header, n) - 1)"}

    def get(f, i):
        return f"try_cast(trim(f[_at[{i}]]) AS double)"

    stage5 = {"_crows": f"CASE WHEN _cproblem IS NULL THEN transform(_data, f -> {_row_from(get)}) END"}
    return [stage1, stage2, stage3, stage4, stage5]


def _let_chain(stages: list[dict[str, str]], output: dict[str, str]) -> str:
    """One SQL expression evaluating ``stages`` in order, each named value exactly once.

    Every stage becomes a struct bound to a lambda variable over a one-element array
    (``transform(array(struct), s -> ...)[0]``), so later stages read earlier values
    as fields instead of repeating their expressions.  Written as separate
    projections, the optimizer would substitute the definitions into every filter
    above them and the expression tree would grow exponentially.
    """
    known: list[str] = []

    def bind(expr: str, var: str | None) -> str:
        if not known or var is None:
            return expr
        pattern = re.compile(r"(?<![\w.'])(" + "|".join(sorted(known, key=len, reverse=True))
                             + r")(?![\w'])")
        return pattern.sub(lambda m: f"{var}.{m.group(1)}", expr)

    def level(k: int) -> str:
        prev = f"s{k - 1}" if k else None
        if k == len(stages):
            fields = ", ".join(f"'{n}', {bind(e, prev)}" for n, e in output.items())
            return f"named_struct({fields})"
        fields = [f"'{n}', {prev}.{n}" for n in known]
        fields += [f"'{n}', {bind(e, prev)}" for n, e in stages[k].items()]
        known.extend(stages[k].keys())
        inner = level(k + 1)
        return f"transform(array(named_struct({', '.join(fields)})), s{k} -> {inner})[0]"

    return level(0)


# --- classification -----------------------------------------------------------------

def decode_requests(requests: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add ``kind`` ('json'/'csv'/null), ``reason`` (null when answerable) and ``rows``.

    ``rows`` is the array of decoded feature structs in body order; it is filled
    whenever the body itself is valid, even if the ``accept`` check fails, and
    ``decoded`` tells whether it is.  ``reason`` follows the combined service,
    which answers JSON and CSV.  Only bodies of ``kinds`` are parsed; others count as
    an unknown content type.
    """
    ct = F.col("content_type")
    types = {"json": JSON_TYPE, "csv": CSV_TYPE}
    kind = F.coalesce(*[F.when(ct == types[k], k) for k in kinds])
    empty = F.col("body").isNull() | (F.col("body") == "")
    df = requests.withColumn("kind", kind)
    is_json = (F.col("kind") == "json") & ~empty
    is_csv = (F.col("kind") == "csv") & ~empty
    json_stages = [{"_v": "try_parse_json(body)"}] + _json_stages()
    json_expr = _let_chain(json_stages, {"problem": "_jproblem", "rows": "_jrows"})
    csv_expr = _let_chain(_csv_stages(), {"problem": "_cproblem", "rows": "_crows"})
    parsed = {"json": (is_json, F.expr(json_expr)), "csv": (is_csv, F.expr(csv_expr))}
    body = F.coalesce(*[F.when(*parsed[k]) for k in kinds])
    accept_ok = F.coalesce(F.col("accept") == JSON_TYPE, F.lit(False))
    verdict = F.transform(F.array(body), lambda d: F.struct(
        (F.col("kind").isNotNull() & ~empty & d["problem"].isNull()).alias("decoded"),
        d["rows"].alias("rows"),
        F.when(F.col("kind").isNull(), "content_type")
         .when(empty, "empty_body")
         .when(d["problem"].isNotNull(), d["problem"])
         .when((F.col("kind") == "json") & ~accept_ok, "accept").alias("reason")))[0]
    df = df.withColumn("_d", verdict)
    df = df.select(*requests.columns, "kind", "_d.decoded", "_d.rows", "_d.reason")
    return df


def service_reason(decoded: DataFrame, service_kind: str) -> Column:
    """Rejection reason as seen by a service that answers only ``service_kind`` bodies."""
    return (F.when(~F.coalesce(F.col("kind") == service_kind, F.lit(False)), "content_type")
            .otherwise(F.col("reason")))


def explode_rows(decoded: DataFrame) -> DataFrame:
    """One row per decoded feature row: request key, position and the nine features."""
    exploded = decoded.where(F.col("decoded")).select(
        "request_id", "received_at", "kind", F.posexplode("rows").alias("position", "r"))
    return exploded.select("request_id", "received_at", "kind",
                           F.col("position").cast("int"),
                           *[F.col(f"r.{f}").alias(f) for f in FEATURES])


def json_response(preds: Column) -> Column:
    """A JSON array of the predictions."""
    return F.to_json(preds)


def csv_response(preds: Column) -> Column:
    """The predictions joined with ',' and no spaces."""
    return F.array_join(F.transform(preds, lambda p: p.cast("string")), ",")
