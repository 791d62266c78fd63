"""Personal data: spans that rules find, and spans that boosted trees add.

Generators with a high recall propose overlapping spans: runs of digits with
their separators, tokens that start with a digit, and loosely written e-mail
addresses. Boosted trees score each proposal by its format and by what stands
around it. They learn from the corpus itself: proposals that a strict rule
confirms are positive, all others negative, while the features leave out what
the rules insist on. Ordinary addresses stand in for loosely written ones, which no rule
can confirm; with an ending that addresses of the corpus don't have, they stand in for phrases such as
"met (at) hotel.lobby". Thresholds set for precision, one for addresses and one for numbers, select the spans to add.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import free_names, saved, without

# Possessive and \G forms of the rules: they find the same spans without backtracking over long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
KINDS = ("email", "ip", "card", "phone")

NUMBER = r"[0-9](?:[\x20().\/-]{0,2}[0-9])++"
TOKEN = r"[0-9][0-9A-Za-z.:\/-]*+"
ADDRESS = r"(?i)(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
# How loosely written addresses put the signs of ordinary ones.
SIGNS = {"@": r"(?i)\x20?[(\[]at[)\]]\x20?", ".": r"(?i)\x20?[(\[]dot[)\]]\x20?"}
# An ending is usual if at least this share of the ordinary addresses have it, so there are 1000 at most.
USUAL = 0.001
CONTEXT = 24
CUES = r"(?i)(?:phone|tel|call|fax|mobile|card|visa|iban|account|ssn|passport|mail|contact|address)[^a-z]*$"

# The feature that tells addresses from numbers.
IS_ADDRESS = 7
ROUNDS, DEPTH, RATE = 24, 3, 0.3
# Distinct feature patterns to learn from, the most frequent first.
MOST_PATTERNS = 4000
PRECISION = 0.99

SPAN = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``combine`` (a sum or a maximum), in n log n steps."""
    distances = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda d: d < F.size(values))
    return F.aggregate(distances, values, lambda totals, d: F.transform(
        totals, lambda x, i: F.when(i >= d, combine(x, F.get(totals, i - d))).otherwise(x)))


def find_spans(text: Column, pattern: str, only_if: Column) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` with their code point offsets and the text around them.

    ``before`` reaches back ``CONTEXT`` characters or to the match before, ``after`` is one character.
    """
    def spans(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        ends = _let(lengths, lambda each: running(each, lambda a, b: a + b))
        return F.transform(F.arrays_zip(found.alias("match"), ends.alias("end")), lambda m, i: F.struct(
            (m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"), m["match"].alias("match"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"))).cast(SPAN)

    none = F.array().cast(SPAN)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(only_if, _let(matches, lambda found: F.when(F.size(found) > 0, _let(
        F.split(text, pattern, -1), lambda gaps: spans(found, gaps))).otherwise(none))).otherwise(none)


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match of the kind's pattern must also satisfy."""
    def ip(span: Column) -> Column:
        return F.forall(F.split(span["match"], r"\."), lambda part: part.rlike(BYTE))

    def card(span: Column) -> Column:
        return _digits(span["match"]).between(12, 19) & F.call_function("luhn_check", without(span["match"], " -"))

    def phone(span: Column) -> Column:
        return _digits(span["match"]).between(9, 15)

    return {"ip": ip, "card": card, "phone": phone}.get(kind, lambda span: F.lit(True))


def _plain(match: Column) -> Column:
    """``match`` with the signs of an ordinary address."""
    return reduce(lambda found, sign: F.regexp_replace(found, SIGNS[sign], sign), SIGNS, match)


def _ending(match: Column) -> Column:
    """What follows an address's last dot, in lower case; empty for numbers."""
    return F.lower(F.regexp_extract(_plain(match), r"@.*\.([^.]+)$", 1))


def _features(span: Column) -> Column:
    """Small whole numbers that describe a span's format and surroundings."""
    match = _plain(span["match"])
    size, digits = F.length(match), _digits(match)
    before, after = span["before"], span["after"]
    count = lambda what: F.least(size - F.length(without(match, what)), F.lit(4))
    values = [F.least(digits, F.lit(20)), F.least(size - digits, F.lit(8)), count("."), count("-"), count(" "), count("()"),
              match.rlike("[A-Za-z]").cast("int"), match.contains("@").cast("int"), before.rlike(CUES).cast("int"),
              before.rlike(r"[A-Za-z0-9.@_=\"-]$").cast("int"), after.rlike(r"[A-Za-z0-9@_\"-]").cast("int"),
              F.coalesce(F.length(F.regexp_extract(match, "[0-9]+$", 0)), F.lit(0))]
    return F.array(*(v.cast("int") for v in values))


def propose(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, the rules' spans of each kind, and the ``proposed`` spans with their features."""
    kept = docs.select(*keep)
    names = free_names(kept, "body", "digit", "spans")
    df = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias(names[0]))
    df = df.withColumn(names[1], F.col(names[0]).rlike("[0-9]"))
    body, digit, spans = map(F.col, names)
    at = body.contains("@")
    found = {"email": find_spans(body, EMAIL, at), "ip": find_spans(body, IP, digit),
             "card": find_spans(body, CARD, digit), "phone": find_spans(body, PHONE, digit & body.contains("+")),
             "number": find_spans(body, NUMBER, digit), "token": find_spans(body, TOKEN, digit),
             "address": find_spans(body, ADDRESS, body.rlike(r"(?i)[(\[]at[)\]]"))}
    df = df.withColumn(names[2], F.struct(*(each.alias(kind) for kind, each in found.items())))
    rules = [F.transform(F.filter(spans[kind], _valid(kind)), lambda s: F.struct(
        *(s[part].alias(part) for part in ("start", "end", "match")))).alias(kind) for kind in KINDS]
    ordered = F.array_sort(F.concat(spans["number"], spans["token"], spans["address"], spans["email"]))
    wide = _let(ordered, lambda every: F.filter(every, lambda s, i: (i == 0) | (
        (s["start"] != F.get(every, i - 1)["start"]) | (s["end"] != F.get(every, i - 1)["end"]))))
    described = F.transform(wide, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _features(s).alias("x"), s["match"].rlike(SIGNS["@"]).alias("loose"),
        _ending(s["match"]).alias("ending")))
    return df.select(*keep, *rules, described.alias("proposed"))


def _after_rules(proposed: Column, rules: Column, place: Callable[[Column], Column], mark: Callable[[Column], Column],
                 at: Callable[[Column], Column]) -> Column:
    """``proposed`` spans as ``s``, each with ``most``: the greatest ``mark`` of the rules' spans whose ``place`` is before its ``at``."""
    shape = "array<struct<at:bigint,mark:bigint,s:struct<start:int,end:int,x:array<int>,loose:boolean,ending:string>>>"
    asked = F.transform(proposed, lambda s: F.struct(at(s).alias("at"), F.lit(-1).alias("mark"), s.alias("s"))).cast(shape)
    known = F.transform(rules, lambda r: F.struct(place(r).alias("at"), mark(r).alias("mark"), F.lit(None).alias("s"))).cast(shape)

    def told(events: Column) -> Column:
        most = _let(F.transform(events, lambda e: e["mark"]), lambda marks: running(marks, F.greatest))
        return F.filter(F.zip_with(events, most, lambda e, m: F.struct(e["s"].alias("s"), m.alias("most"))), lambda e: e["s"].isNotNull())

    return _let(F.array_sort(F.concat(asked, known)), told)


def _place(end: Column, start: Column) -> Column:
    """One number that orders spans by end, then start."""
    return end.cast("bigint") * F.lit(1 << 31) + start


def _confirmed(proposed: Column, rules: Column) -> Column:
    """``proposed`` with ``yes``: a rule's span has the same end, and the same start or one before."""
    order = lambda s: _place(s["end"], s["start"])
    told = _after_rules(proposed, rules, order, order, lambda s: order(s) + 1)
    return F.transform(told, lambda t: F.struct(t["s"].alias("s"), (t["most"] >= _place(t["s"]["end"], t["s"]["start"] - 1)).alias("yes")))


def _free(proposed: Column, rules: Column) -> Column:
    """The ``proposed`` spans that overlap no rule's span."""
    told = _after_rules(proposed, rules, lambda r: r["start"], lambda r: r["end"], lambda s: s["end"])
    return F.transform(F.filter(told, lambda t: t["most"] <= t["s"]["start"]), lambda t: t["s"])


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _grow(rows: list, depth: int) -> float | tuple:
    """A regression tree on (features, residual, curvature) rows: a value, or (feature, limit, below, above)."""
    total, curve = sum(r[1] for r in rows), sum(r[2] for r in rows)
    value = total / (curve + 1.0)
    best = (1e-6, None, None)
    for f in range(len(rows[0][0])) if depth else ():
        bins = defaultdict(lambda: [0.0, 0.0])
        for x, residual, bend in rows:
            bins[x[f]][0] += residual
            bins[x[f]][1] += bend
        left, below = 0.0, 0.0
        for limit in sorted(bins)[:-1]:
            left, below = left + bins[limit][0], below + bins[limit][1]
            gain = left ** 2 / (below + 1) + (total - left) ** 2 / (curve - below + 1) - total ** 2 / (curve + 1)
            best = max(best, (gain, f, limit), key=lambda b: b[0])
    if best[1] is None:
        return value
    _, f, limit = best
    return f, limit, _grow([r for r in rows if r[0][f] <= limit], depth - 1), _grow([r for r in rows if r[0][f] > limit], depth - 1)


def _value(tree: float | tuple, x: list[int]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
    return tree


def learn(patterns: list[tuple[list[int], int, int]], precision: float = PRECISION) -> tuple[float, list, list[float]]:
    """Bias, trees and the thresholds of numbers and addresses from (features, positives, negatives) patterns by gradient boosting
    on the logistic loss. A threshold is the lowest one at which ``precision`` of the selected
    rows of its class are positive, on the third of the patterns that is held out of the fit. It lies
    halfway between the last score selected and the next."""
    fit = [p for i, p in enumerate(patterns) if i % 3] or patterns
    held = [p for i, p in enumerate(patterns) if i % 3 == 0] or patterns
    positive, negative = (sum(p[i] for p in fit) + 1.0 for i in (1, 2))
    bias, trees, scores = math.log(positive / negative), [], [math.log(positive / negative)] * len(fit)
    for _ in range(ROUNDS):
        rows = []
        for (x, yes, no), score in zip(fit, scores):
            p = 1 / (1 + math.exp(-score))
            rows.append((x, yes - p * (yes + no), p * (1 - p) * (yes + no)))
        trees.append(_grow(rows, DEPTH))
        scores = [s + RATE * _value(trees[-1], x) for s, (x, _, _) in zip(scores, fit)]
    thresholds = [math.inf, math.inf]
    for kind in (0, 1):
        ranked = sorted(((bias + RATE * sum(_value(t, x) for t in trees), a, b) for x, a, b in held if x[IS_ADDRESS] == kind), reverse=True)
        yes = no = 0
        for (score, a, b), (below, *_) in zip(ranked, [*ranked[1:], (0.0,)]):
            yes, no = yes + a, no + b
            if score > max(below, 0) and yes >= precision * (yes + no):
                thresholds[kind] = (score + max(below, 0)) / 2
    return bias, trees, thresholds


def _score(model: tuple[float, list, list[float]], x: Column) -> Column:
    """The model as a Spark expression over a feature array."""
    def branch(tree: float | tuple) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        return F.when(F.get(x, F.lit(tree[0])) <= tree[1], branch(tree[2])).otherwise(branch(tree[3]))
    bias, trees, _ = model
    return F.lit(bias) + RATE * reduce(lambda a, b: a + b, map(branch, trees), F.lit(0.0))


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the spans of every text: ``email``, ``ip``, ``card``, ``phone`` by rule, ``added`` by the trees.

    Offsets count code points, ends are exclusive. Added spans overlap neither a rule's span nor a
    better one among the added. A null text has no spans; repeated rows get equal results. Texts are read
    once and only spans and features are stored. The trees learn from counts of feature patterns over
    all documents, the ``MOST_PATTERNS`` most frequent.
    """
    found = saved(propose(docs, text, keep), "personal_data")
    rules = F.concat(*KINDS)
    endings = found.select(F.explode("email").alias("e")).groupBy(_ending(F.col("e.match")).alias("ending")).count()
    every = endings.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    usual = [r["ending"] for r in endings.filter(F.col("count") >= USUAL * every).collect()]
    known = lambda s: F.array(s["ending"].isin(usual).cast("int"))
    # Each ordinary address is also a negative example, with an unusual ending.
    examples = F.flatten(F.transform(_confirmed(F.filter("proposed", lambda s: ~s["loose"]), rules), lambda t: F.when(
        F.get(t["s"]["x"], F.lit(IS_ADDRESS)) == 1, F.array(
            F.struct(F.concat(t["s"]["x"], known(t["s"])).alias("x"), t["yes"].alias("yes")),
            F.struct(F.concat(t["s"]["x"], F.array(F.lit(0))).alias("x"), F.lit(False).alias("yes")))).otherwise(
        F.array(F.struct(F.concat(t["s"]["x"], F.array(F.lit(0))).alias("x"), t["yes"].alias("yes"))))))
    patterns = (found.filter(F.size("proposed") > 0).select(F.explode(examples).alias("p")).groupBy("p.x")
                .agg(F.count_if("p.yes").alias("yes"), F.count_if(~F.col("p.yes")).alias("no"))
                .orderBy(F.desc(F.col("yes") + F.col("no")), "x").limit(MOST_PATTERNS).collect())
    none = F.array().cast("array<struct<start:int,end:int>>")
    if not patterns:
        return found.select(*keep, *KINDS, none.alias("added"))
    model = learn([(list(p["x"]), p["yes"], p["no"]) for p in patterns])
    fresh = F.transform(_free(F.col("proposed"), rules), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(s["x"], known(s)).alias("x")))
    least = lambda x: F.when(F.get(x, F.lit(IS_ADDRESS)) == 1, F.lit(model[2][1])).otherwise(F.lit(model[2][0]))
    scored = F.transform(fresh, lambda s: F.struct(
        (-_score(model, s["x"])).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), least(s["x"]).alias("least")))
    good = F.array_sort(F.filter(scored, lambda s: -s["rank"] >= s["least"]))
    chosen = F.aggregate(good, none, lambda taken, s: F.when(_overlaps(s, taken), taken).otherwise(
        F.array_append(taken, F.struct(s["start"].alias("start"), s["end"].alias("end")))))
    return found.select(*keep, *KINDS, F.when(F.size("proposed") > 0, chosen).otherwise(none).alias("added"))
