"""A report definition compiled from the codebook table.

The codebook lists, per report column, the question it reads and, for coded columns, the
answers in code order (``code`` 1..n, lower code wins). A report is one ``select`` of Column
expressions built from it, so the definition must be known when the plan is built: the column
list *is* the output schema. The codebook is a small, fixed dimension table (hundreds of rows),
read once on the driver like a configuration file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import packed

CODED = "coded"
FREE_VALUE_KINDS = ("number", "text", "date")


@dataclass(frozen=True)
class ReportColumn:
    """One report column: position, name, question, kind and (coded only) its rules."""

    pos: int
    name: str
    concept: int
    kind: str
    rules: tuple[tuple[int, int | None], ...] = ()  # (code, answer_id), ascending code

    @property
    def coded(self) -> bool:
        return self.kind == CODED

    def expr(self, obs: Column | str, legacy: bool = False, bodies: Column | str | None = None) -> Column:
        """The column's value for a packed string; ``bodies`` may name its token bodies, split before."""
        if self.coded:
            return packed.decode_coded(obs, self.concept, self.rules)
        if legacy:
            o = F.col(obs) if isinstance(obs, str) else obs
            return F.when(packed.has_concept(o, self.concept), packed.legacy_render(packed.legacy_extract_values(o, self.concept)))
        return packed.decode_values(obs, self.concept) if bodies is None else packed.values_in(bodies, self.concept)


@dataclass(frozen=True)
class ReportDefinition:
    """An ordered list of report columns."""

    columns: tuple[ReportColumn, ...]

    @property
    def coded_columns(self) -> tuple[ReportColumn, ...]:
        return tuple(c for c in self.columns if c.coded)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ReportColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"no report column named {name!r}")

    def select_exprs(self, obs: Column | str = "obs", legacy: bool = False, bodies: Column | str | None = None) -> list[Column]:
        return [c.expr(obs, legacy, bodies).alias(c.name) for c in self.columns]

    def only(self, names: list[str]) -> "ReportDefinition":
        wanted = set(names)
        return ReportDefinition(tuple(c for c in self.columns if c.name in wanted))

    @classmethod
    def from_rows(cls, rows) -> "ReportDefinition":
        """Build from ``(column_pos, report_column, concept_id, answer_id, code, value_kind)`` rows."""
        by_pos: dict[int, dict] = {}
        for pos, name, concept, answer, code, kind in rows:
            entry = by_pos.setdefault(int(pos), {"name": name, "concept": int(concept), "kind": kind, "rules": set()})
            if (entry["name"], entry["concept"], entry["kind"]) != (name, int(concept), kind):
                raise ValueError(f"codebook position {pos} names two different columns")
            if kind == CODED:
                if code is None:
                    raise ValueError(f"coded column {name!r} has a rule without a code")
                # a rule without an answer is kept (it is listed) but can never match
                entry["rules"].add((int(code), None if answer is None else int(answer)))
            elif kind not in FREE_VALUE_KINDS:
                raise ValueError(f"unknown value_kind {kind!r} for column {name!r}")
        cols = []
        for pos in sorted(by_pos):
            e = by_pos[pos]
            codes = [c for c, _ in e["rules"]]
            if len(codes) != len(set(codes)):
                raise ValueError(f"column {e['name']!r} gives one code to two answers")
            rules = tuple(sorted(e["rules"], key=lambda r: r[0]))
            cols.append(ReportColumn(pos, e["name"], e["concept"], e["kind"], rules))
        names = [c.name for c in cols]
        if len(names) != len(set(names)):
            raise ValueError("two codebook positions share a report column name")
        return cls(tuple(cols))

    @classmethod
    def from_codebook(cls, codebook: DataFrame) -> "ReportDefinition":
        """Compile the codebook table, which defines the report's columns."""
        rules = codebook.select(
            "column_pos", "report_column", "concept_id", "answer_id", "code", "value_kind"
        ).distinct()
        return cls.from_rows([tuple(r) for r in rules.collect()])
