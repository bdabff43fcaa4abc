"""Column expressions over the packed observation string.

A packed string holds one encounter's observations as tokens::

    !!1834=7850!! ## !!1915=some text!! ## !!5096=2020-03-01!!

Every function here maps Column to Column with Spark built-ins only, so it stays inside
whole-stage code generation, needs no shuffle and works the same on a batch or a stream.

Two families of test exist and they are deliberately different:

* substring tests (``has_answer``, ``has_concept``, ``decode_coded``) look for the literal
  text ``!!C=A!!`` or ``!!C=`` anywhere in the string, also inside free text or in a
  malformed string;
* token functions (``tokens``, ``extract_values``, ``decode_values``) read only strings that
  start and end with ``!!``: strip those marks, split on ``!! ## !!``, and cut each piece at
  its first ``=`` into concept text and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token layout: a token is MARK + concept + EQ + value + MARK, tokens are joined by SEP.
MARK = "!!"
EQ = "="
SEP = " ## "
PIECE_SEP = MARK + SEP + MARK  # what separates two token bodies: '!! ## !!'
PIECE_SEP_REGEX = "!! ## !!"  # no regex metacharacters, so the literal is its own pattern

WELL_FORMED_PIECE = r"\A[0-9]+="  # a well-formed token body: ASCII digits, then '='
CONCEPT_ID_TEXT = r"\A[0-9]{1,9}\z"  # concept text that is a valid INT id


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def answer_token(concept: int, answer: int | str) -> str:
    """The exact text of a coded token, e.g. ``!!1834=1068!!``."""
    return f"{MARK}{int(concept)}{EQ}{answer}{MARK}"


def concept_prefix(concept: int) -> str:
    """The text every token of a concept starts with, e.g. ``!!1834=``."""
    return f"{MARK}{int(concept)}{EQ}"


def has_answer(obs: Column | str, concept: int, answer: int) -> Column:
    """True when ``!!concept=answer!!`` occurs anywhere in ``obs``; NULL for NULL ``obs``."""
    return _col(obs).contains(answer_token(concept, answer))


def has_concept(obs: Column | str, concept: int) -> Column:
    """True when ``!!concept=`` occurs anywhere in ``obs``; NULL for NULL ``obs``."""
    return _col(obs).contains(concept_prefix(concept))


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ref(obs: str) -> str:
    """A column name as a quoted SQL identifier (``a.b`` stays a field path)."""
    return ".".join(f"`{part}`" for part in obs.split("."))


def decode_coded_sql(obs: str, concept: int, rules: Sequence[tuple[int, int | None]]) -> str:
    """SQL text of ``decode_coded`` over the SQL expression ``obs``."""
    ordered = sorted({(int(code), int(ans)) for code, ans in rules if ans is not None})
    if not ordered:
        return "CAST(NULL AS INT)"
    branches = " ".join(
        f"WHEN contains({obs}, {sql_string(answer_token(concept, ans))}) THEN {code}" for code, ans in ordered
    )
    return f"CAST(CASE WHEN contains({obs}, {sql_string(concept_prefix(concept))}) THEN CASE {branches} END END AS INT)"


def decode_coded(obs: Column | str, concept: int, rules: Sequence[tuple[int, int | None]]) -> Column:
    """Smallest code whose answer token occurs in ``obs``, else NULL.

    ``rules`` is a list of ``(code, answer_id)``; a rule whose answer is None never matches.
    The chain is built in ascending code order so the first matching branch is the smallest
    code, and it sits behind one ``!!C=`` guard: most concepts are absent from a row, so most
    rows pay one substring scan per column instead of one per rule. Token order in the string
    never changes the result.

    With ``obs`` given as a column name the expression is built as SQL text and parsed once,
    which keeps plans with hundreds of such columns quick to build.
    """
    if isinstance(obs, str):
        return F.expr(decode_coded_sql(sql_ref(obs), concept, rules))
    o = obs
    ordered = sorted({(int(code), int(ans)) for code, ans in rules if ans is not None})
    if not ordered:
        return F.lit(None).cast("int")
    chain = None
    for code, ans in ordered:
        test = o.contains(answer_token(concept, ans))
        chain = F.when(test, F.lit(code)) if chain is None else chain.when(test, F.lit(code))
    return F.when(has_concept(o, concept), chain).cast("int")


def token_bodies(obs: Column | str) -> Column:
    """Array of token bodies (``concept=value`` text) in string order.

    Strings that do not both start and end with ``!!`` have no tokens (empty array); NULL stays
    NULL. Bodies are not yet checked for an ``=``.
    """
    o = _col(obs)
    inner = F.substring(o, 3, F.greatest(F.length(o) - 4, F.lit(0)))
    framed = o.startswith(MARK) & o.endswith(MARK)
    return F.when(o.isNull(), F.lit(None)).when(
        framed, F.split(inner, PIECE_SEP_REGEX, -1)
    ).otherwise(F.array().cast("array<string>"))


def tokens(obs: Column | str) -> Column:
    """Array of ``struct(position, concept_text, value)`` for every token with an ``=``.

    ``position`` is the 1-based place of the piece in the string, counting pieces without an
    ``=`` too, so positions stay faithful to the string.
    """
    bodies = token_bodies(obs)
    numbered = F.transform(
        bodies,
        lambda piece, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.instr(piece, EQ).alias("eq"),
            piece.alias("piece"),
        ),
    )
    with_eq = F.filter(numbered, lambda t: t["eq"] > 0)
    return F.transform(
        with_eq,
        lambda t: F.struct(
            t["position"].alias("position"),
            F.substring(t["piece"], F.lit(1), t["eq"] - 1).alias("concept_text"),
            _after(t["piece"], t["eq"]).alias("value"),
        ),
    )


def _after(piece: Column, eq_pos: Column) -> Column:
    """Text after position ``eq_pos`` (1-based) to the end of ``piece``."""
    return F.substring(piece, eq_pos + 1, F.length(piece))


def concept_id_of(concept_text: Column) -> Column:
    """Concept text as INT when it is one to nine ASCII digits, else NULL."""
    return F.when(concept_text.rlike(CONCEPT_ID_TEXT), concept_text.cast("int"))


def token_bodies_sql(obs: str) -> str:
    """SQL text of ``token_bodies`` over the SQL expression ``obs``."""
    return (
        f"CASE WHEN {obs} IS NULL THEN NULL "
        f"WHEN startswith({obs}, '!!') AND endswith({obs}, '!!') "
        f"THEN split(substring({obs}, 3, greatest(length({obs}) - 4, 0)), {sql_string(PIECE_SEP_REGEX)}, -1) "
        f"ELSE CAST(array() AS ARRAY<STRING>) END"
    )


def extract_values_sql(obs: str, concept: int) -> str:
    """SQL text of ``extract_values`` over the SQL expression ``obs``."""
    head = f"{int(concept)}{EQ}"
    values = (
        f"transform(filter({token_bodies_sql(obs)}, p -> startswith(p, {sql_string(head)})), "
        f"p -> substring(p, {len(head) + 1}))"
    )
    return (
        f"CASE WHEN {obs} IS NULL THEN NULL "
        f"WHEN contains({obs}, {sql_string(concept_prefix(concept))}) THEN {values} "
        f"ELSE CAST(array() AS ARRAY<STRING>) END"
    )


def extract_values(obs: Column | str, concept: int) -> Column:
    """Every value of ``concept`` in string order; empty array when none; NULL for NULL obs.

    A token belongs to the concept when its text before the first ``=`` equals the concept id
    exactly, i.e. the body starts with ``C=`` (ids hold no ``=``). The ``!!C=`` guard skips the
    split for rows that cannot hold such a token: every token of C is preceded by ``!!``.
    """
    if isinstance(obs, str):
        return F.expr(extract_values_sql(sql_ref(obs), concept))
    o = obs
    head = f"{int(concept)}{EQ}"
    n = len(head)
    values = F.transform(
        F.filter(token_bodies(o), lambda piece: piece.startswith(head)),
        lambda piece: F.substring(piece, n + 1, F.length(piece)),
    )
    return F.when(o.isNull(), F.lit(None)).when(
        has_concept(o, concept), values
    ).otherwise(F.array().cast("array<string>"))


def decode_values(obs: Column | str, concept: int) -> Column:
    """The free-value report column: ``extract_values`` where a token exists, else NULL."""
    if isinstance(obs, str):
        vals = extract_values_sql(sql_ref(obs), concept)
        return F.expr(f"CASE WHEN size({vals}) > 0 THEN {vals} END")
    vals = extract_values(obs, concept)
    return F.when(F.size(vals) > 0, vals)


def has_value(bodies: Column | str, concept: int) -> Column:
    """True when one of the token bodies (``token_bodies``) belongs to ``concept``."""
    return F.exists(_col(bodies), lambda piece: piece.startswith(f"{int(concept)}{EQ}"))


def values_in(bodies: Column | str, concept: int) -> Column:
    """``decode_values`` from token bodies, so that many columns share one split of the string."""
    head = f"{int(concept)}{EQ}"
    own = F.filter(_col(bodies), lambda piece: piece.startswith(head))
    return F.when(has_value(bodies, concept), F.transform(own, lambda piece: F.substring(piece, len(head) + 1, F.length(piece))))


def legacy_extract_values(obs: Column | str, concept: int) -> Column:
    """The earlier report format's extractor: a token counts only with ``## `` around it.

    It misses the first and last token and every second one of an adjacent run, and ``(?d)``
    keeps ``.`` from crossing a newline. Kept for reproducing reports loaded that way.
    """
    pattern = f"(?d)## !!{int(concept)}=(.+?)!! ##"
    return F.regexp_extract_all(_col(obs), F.lit(pattern), 1)


def legacy_render(values: Column) -> Column:
    """A list rendered the way an untyped Python UDF returns it: ``[a, b]`` or ``[]``."""
    return F.concat(F.lit("["), F.array_join(values, ", "), F.lit("]"))


def is_well_formed(obs: Column | str) -> Column:
    """True when ``obs`` follows the token format exactly; NULL for NULL ``obs``.

    It starts and ends with ``!!``, is at least five characters long, and every piece between
    the ``!! ## !!`` separators starts with ASCII digits and an ``=``.
    """
    o = _col(obs)
    inner = F.substring(o, 3, F.greatest(F.length(o) - 4, F.lit(0)))
    pieces = F.split(inner, PIECE_SEP_REGEX, -1)
    return (
        o.startswith(MARK)
        & o.endswith(MARK)
        & (F.length(o) >= 5)
        & F.forall(pieces, lambda p: p.rlike(WELL_FORMED_PIECE))
    )
