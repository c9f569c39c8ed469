"""The violation rule as data, compiled to native Column expressions.

A rule has a *scene gate* (some classes present, or some absent) and two
sets of violating classes: one used when the gate holds, one otherwise.
Rules never look at geometry, score or tracking; they read only the
frame's class ids, so rule queries never touch the image bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.detections import distinct_detections


@dataclass(frozen=True)
class ViolationRule:
    """gate = any of ``any_present`` occurs, or any of ``any_absent`` is missing."""

    name: str
    any_present: tuple[int, ...]
    any_absent: tuple[int, ...]
    classes_if_gate: tuple[int, ...]
    classes_otherwise: tuple[int, ...]

    @classmethod
    def from_names(cls, name: str, class_ids: dict[str, int], any_present, any_absent,
                   classes_if_gate, classes_otherwise) -> "ViolationRule":
        """Build a rule from class names, resolved against the caller's class list."""
        def ids(names):
            missing = [n for n in names if n not in class_ids]
            if missing:
                raise ValueError(f"unknown class names: {missing}")
            return tuple(class_ids[n] for n in names)
        return cls(name, ids(any_present), ids(any_absent), ids(classes_if_gate),
                   ids(classes_otherwise))

    @property
    def classes(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.any_present) | set(self.any_absent)
                            | set(self.classes_if_gate) | set(self.classes_otherwise)))


# The rule as the detection job codes it: class 0 counts only while the gate
# (3 present, or 7 absent, or 8 absent) holds; class 6 always counts.
LITERAL = ViolationRule("literal", (3,), (7, 8), (0, 6), (6,))
# The reading of the code comment: class 0 counts only when the gate fails.
CORRECTED = ViolationRule("corrected", (3,), (7, 8), (6,), (0, 6))

def _empty_ints() -> Column:
    return F.array().cast("array<int>")


def has_class(classes: Column, k: int) -> Column:
    """Whether class ``k`` occurs; null for a null array."""
    return F.array_contains(classes, F.lit(k))


def gate(classes: Column, rule: ViolationRule = LITERAL) -> Column:
    """The scene gate; false for a null array (an undecodable frame)."""
    terms = [has_class(classes, k) for k in rule.any_present]
    terms += [~has_class(classes, k) for k in rule.any_absent]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def _violates(rule: ViolationRule, g: Column):
    def pred(c: Column) -> Column:
        return F.when(g, c.isin(list(rule.classes_if_gate))).otherwise(
            c.isin(list(rule.classes_otherwise)))
    return pred


def violations(classes: Column, rule: ViolationRule = LITERAL) -> Column:
    """Violating class ids in detection order, repeats kept; empty for a null array."""
    g = gate(classes, rule)
    return F.coalesce(F.filter(classes, _violates(rule, g)), _empty_ints())


def violation_positions(classes: Column, rule: ViolationRule = LITERAL) -> Column:
    """1-based array positions of the violating detections."""
    g = gate(classes, rule)
    pred = _violates(rule, g)
    tagged = F.transform(classes, lambda c, i: F.struct(c.alias("c"), (i + 1).cast("int").alias("i")))
    kept = F.filter(tagged, lambda t: pred(t["c"]))
    return F.coalesce(F.transform(kept, lambda t: t["i"]), _empty_ints())


def is_violation(classes: Column, rule: ViolationRule = LITERAL) -> Column:
    return F.size(violations(classes, rule)) > 0


def apply_rule(df: DataFrame, rule: ViolationRule = LITERAL, classes: str = "class_id") -> DataFrame:
    """Add gate, violations, is_violation and n_violations."""
    c = F.col(classes)
    v = violations(c, rule)
    return (df.withColumn("gate", gate(c, rule)).withColumn("violations", v)
            .withColumn("is_violation", F.size("violations") > 0)
            .withColumn("n_violations", F.size("violations")))


def class_presence(detections: DataFrame, class_ids=LITERAL.classes) -> DataFrame:
    """Per frame, whether each class occurs; all null for a null array."""
    c = F.col("class_id")
    return distinct_detections(detections).select(
        "partition", "offset", *[has_class(c, k).alias(f"has_{k}") for k in class_ids])


def scene_gate(detections: DataFrame, rule: ViolationRule = LITERAL) -> DataFrame:
    return distinct_detections(detections).select("partition", "offset", gate(F.col("class_id"), rule).alias("gate"))


def violating_detections(detections: DataFrame, rule: ViolationRule = LITERAL) -> DataFrame:
    c = F.col("class_id")
    return distinct_detections(detections).select(
        "partition", "offset", violations(c, rule).alias("violations"),
        violation_positions(c, rule).alias("violation_idx"))


def flag_frames(detections: DataFrame, rule: ViolationRule = LITERAL) -> DataFrame:
    c = F.col("class_id")
    v = violations(c, rule)
    return distinct_detections(detections).select(
        "partition", "offset", (F.size(v) > 0).alias("is_violation"), F.size(v).alias("n_violations"))


def flag_frames_with(detections: DataFrame, rule: ViolationRule) -> DataFrame:
    c = F.col("class_id")
    return distinct_detections(detections).select(
        "partition", "offset", violations(c, rule).alias("violations"),
        is_violation(c, rule).alias("is_violation"))


def suppress(classes: str = "class_id", when_present: int = 3, drop: int = 0):
    """Keep-mask for the draft suppression: drop class ``drop`` where ``when_present`` occurs."""
    c = F.col(classes)
    fire = F.coalesce(has_class(c, when_present), F.lit(False))
    return F.transform(c, lambda x: ~(fire & (x == drop)))


def suppress_detections(detections: DataFrame, when_present: int = 3, drop: int = 0) -> DataFrame:
    """Remove class ``drop`` from frames that also contain ``when_present``; idempotent."""
    keep = suppress("class_id", when_present, drop)
    d = distinct_detections(detections).withColumn("_keep", keep)

    def masked(arr: str) -> Column:
        kept = F.transform(F.filter(F.arrays_zip(F.col(arr).alias("v"), F.col("_keep").alias("k")),
                                    lambda z: z["k"]), lambda z: z["v"])
        # Without class ids nothing can be dropped: the array stays as it is.
        return F.when(F.col("_keep").isNull(), F.col(arr)).otherwise(kept)

    return d.select("partition", "offset",
                    masked("class_id").alias("class_id"), masked("confidence").alias("confidence"),
                    masked("xyxy").alias("xyxy"),
                    F.when(F.col("class_id").isNull(), 0).otherwise(
                        F.size(F.filter("_keep", lambda k: ~k))).alias("removed"))


def route(classes: Column, rule: ViolationRule = LITERAL) -> Column:
    """flagged, invalid (null arrays) or clear."""
    return (F.when(classes.isNull(), F.lit("invalid"))
            .when(is_violation(classes, rule), F.lit("flagged")).otherwise(F.lit("clear")))


def route_results(detections: DataFrame, rule: ViolationRule = LITERAL) -> DataFrame:
    return distinct_detections(detections).select("partition", "offset", route(F.col("class_id"), rule).alias("route"))
