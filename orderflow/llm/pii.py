"""Personal data in texts, found with SQL functions alone.

Formats that prove themselves (addresses with a domain, card numbers with a right
check digit and so on) are always reported. Other number groups and disguised
addresses are candidates: labelers by pattern, by gazetteer and by context each vote
on them or abstain. Expectation-maximisation over the counts of all vote patterns
estimates the labelers' reliabilities, and a logistic span classifier is trained on
its posteriors; candidates that it takes for personal data are reported as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import materialize

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats match the same as plain ones here, without backtracking; a match
# begins at the start of a run of its first characters or where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number in one piece or in groups, apart from letters and other digits.
NUMBER_GROUP = r"(?<![A-Za-z0-9_=/.+-])(?:[0-9]{7,19}|\(?[0-9]{1,4}(?:[\x20().-]{1,2}[0-9]{2,4}){2,5})(?![A-Za-z0-9_=/])"
DISGUISED_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]++)++"

OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": f"s.value rlike r'{OCTETS}'",
    "card": f"length({DIGITS}) between 12 and 19 and luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 9 and 15",
}

#: Beginnings of card numbers that issuers use.
ISSUERS = r"^(4|5[1-5]|2[2-7]|34|37|35|30|36|38|6011|62|64|65)"
#: Ends of addresses that many people have: general domains and those of some countries.
DOMAINS = r"(?i)(com|org|net|edu|info|io|eu|uk|us|de|at|ch|fr|be|es|mx|ar|it|nl|pl|pt|br)$"
#: Words before a number that speak for and against personal data, in four languages.
CUES = r"(?i)(card|karte|carte|tarjeta|visa|phone|telefon|tel|mobil|fax|call|contact|account|konto|compte|cuenta|ssn|iban|mail)[^A-Za-z]{0,12}$"
COUNTER_CUES = r"(?i)(version|isbn|issn|order|build|commit|hash|token|secret|key|page|article|doi)[^A-Za-z]{0,12}$"
PHONE_SHAPE = r"^(\(0?[0-9]{2,4}\)|0[0-9]{1,4}|[0-9]{3})[\x20.-]{1,2}[0-9]{3,4}([\x20.-][0-9]{2,4})+$"
DATE_OR_VERSION = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|[0-9]{1,3}([.][0-9]{1,3}){2,})"

ROUNDS = 200
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
#: Arrays grow by copying, so long lists of matches are built in blocks of so many.
BLOCK = 256


def _blocks(items: str) -> str:
    """SQL for an array cut into arrays of BLOCK elements."""
    return f"""transform(array({items}), whole -> if(size(whole) = 0, array(),
        transform(sequence(0, (size(whole) - 1) div {BLOCK}), b -> slice(whole, int(b) * {BLOCK} + 1, {BLOCK}))))[0]"""


def _with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add the column name: all matches of a pattern in body, with their positions.

    The text between matches comes from a split by the same pattern; adding up both
    lengths gives the positions. A text without matches isn't split.
    """
    found = rows.withColumn("_found", F.regexp_extract_all("body", F.lit(pattern), F.lit(0)))
    matches = """zip_with(_found, slice(_split, 1, size(_found)), (v, g) ->
        named_struct('value', v, 'gap', length(g), 'size', length(v), 'before', right(g, 40)))"""
    return found.withColumn("_split", F.when(F.size("_found") > 0, F.split("body", pattern, -1))).withColumn(name, F.expr(f"""
        if(size(_found) = 0, cast(array() as {SPAN}), aggregate(
            {_blocks(matches)},
            named_struct('at', 0, 'out', cast(array() as array<{SPAN}>)),
            (done, block) -> aggregate(
                block,
                named_struct('at', done.at, 'out', cast(array() as {SPAN})),
                (a, m) -> named_struct('at', a.at + m.gap + m.size, 'out', concat(a.out, array(named_struct(
                    'start', a.at + m.gap, 'end', a.at + m.gap + m.size, 'value', m.value, 'before', m.before)))),
                a -> named_struct('at', a.at, 'out', concat(done.out, array(a.out)))),
            done -> flatten(done.out)))""")).drop("_found", "_split")


def _votes() -> str:
    """SQL for a candidate's votes: p (personal), n (not) or - (abstains) per labeler.

    The labelers go by check digit, card issuer, the words before, shape, and domain.
    """
    mail, size = "s.value like '%at%'", f"length({DIGITS})"
    return f"""concat(
        case when {mail} or {size} < 12 then '-' when luhn_check({DIGITS}) then 'p' else 'n' end,
        case when {mail} or {size} < 12 then '-' when {DIGITS} rlike r'{ISSUERS}' then 'p' else 'n' end,
        case when s.before rlike r'{CUES}' then 'p' when s.before rlike r'{COUNTER_CUES}' then 'n' else '-' end,
        case when {mail} then '-' when s.value rlike r'{DATE_OR_VERSION}' then 'n' when s.value rlike r'{PHONE_SHAPE}' then 'p'
             when s.value rlike '^[0-9]+$' then 'n' else '-' end,
        case when not {mail} then '-' when s.value rlike r'{DOMAINS}' then 'p' else 'n' end)"""


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, the proven spans of each kind, and candidates with their votes."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    for kind, pattern in PATTERNS.items():
        rows = _with_matches(rows, kind, pattern)
    valid = [
        F.expr(f"transform(filter({k}, s -> {VALID[k]}), s -> struct(s.start as start, {i} as kind, s.end as end))").alias(k)
        for i, k in enumerate(KINDS)
    ]
    rows = rows.select("doc_id", "body", *valid)
    rows = rows.withColumn("proven", F.sort_array(F.concat(*KINDS)))
    rows = _with_matches(_with_matches(rows, "numbers", NUMBER_GROUP), "mails", DISGUISED_EMAIL)
    rows = rows.withColumn("others", F.concat("numbers", "mails"))
    kind = f"case when s.value like '%at%' then 0 when length({DIGITS}) >= 12 then 2 else 3 end"
    # Only blocks of proven spans that reach a candidate are looked through.
    candidates = F.expr(f"""
        transform(
            transform(
                array(transform({_blocks('proven')}, b -> named_struct('low', b[0].start, 'high', array_max(b.end), 'spans', b))),
                blocks -> filter(others, s -> not exists(blocks, b ->
                    b.low < s.end and s.start < b.high and exists(b.spans, p -> p.start < s.end and s.start < p.end))))[0],
            s -> struct(s.start as start, {kind} as kind, s.end as end, {_votes()} as votes))""")
    return rows.select("doc_id", "proven", candidates.alias("candidates"))


def estimate(patterns: dict[str, int]) -> dict[str, float]:
    """Posterior of being personal for each vote pattern, by expectation-maximisation.

    It starts from the share of votes for personal data. Votes of labelers that
    abstain say nothing.
    """
    posterior = {p: (p.count("p") + 0.5) / (p.count("p") + p.count("n") + 1) for p in patterns}
    for _ in range(ROUNDS if patterns else 0):
        total = sum(patterns.values())
        share = (sum(n * posterior[p] for p, n in patterns.items()) + 1) / (total + 2)
        odds = dict.fromkeys(patterns, math.log(share / (1 - share)))
        for i in range(len(next(iter(patterns)))):
            seen = {(v, y): 1.0 for v in "pn" for y in (0, 1)}
            for p, n in patterns.items():
                if p[i] != "-":
                    seen[p[i], 1] += n * posterior[p]
                    seen[p[i], 0] += n * (1 - posterior[p])
            for p in patterns:
                if p[i] != "-":
                    rates = [seen[p[i], y] / (seen["p", y] + seen["n", y]) for y in (0, 1)]
                    odds[p] += math.log(rates[1] / rates[0])
        posterior = {p: 1 / (1 + math.exp(-max(-500, min(500, x)))) for p, x in odds.items()}
    return posterior


def train_classifier(patterns: dict[str, int], posterior: dict[str, float]) -> dict[str, float]:
    """A logistic classifier of spans by their votes, fitted to the posteriors; its scores."""
    if not patterns:
        return {}
    total = sum(patterns.values())
    weights: dict[tuple, float] = {}
    features = {p: [(-1, "")] + [(i, v) for i, v in enumerate(p) if v != "-"] for p in patterns}
    score = lambda p: 1 / (1 + math.exp(-max(-500, min(500, sum(weights.get(f, 0.0) for f in features[p])))))
    for _ in range(10 * ROUNDS):
        errors = {p: n / total * (posterior[p] - score(p)) for p, n in patterns.items()}
        for p, error in errors.items():
            for f in features[p]:
                weights[f] = weights.get(f, 0.0) + error
    return {p: score(p) for p in patterns}


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per row of docs: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    The counts and the digest cover the proven spans; spans lists these and the
    candidates accepted, as kind:start:end in code points, by start. Candidates never
    overlap proven spans. A missing text is an empty one, without spans; rows that
    repeat give repeated results. Other columns are ignored.
    """
    found = materialize(find_spans(docs), "personal-data-spans")
    votes = found.select(F.explode("candidates.votes").alias("votes")).groupBy("votes").count()
    patterns = {r["votes"]: r["count"] for r in votes.collect()}  # at most 3 to the power of the labelers
    scores = train_classifier(patterns, estimate(patterns))
    accepted = [p for p, s in scores.items() if s >= threshold]
    plain = F.transform(
        F.filter("candidates", lambda s: s["votes"].isin(accepted)),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    counts = [F.expr(f"cast(size(filter(proven, s -> s.kind = {i})) as long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("proven")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("proven", plain))).alias("spans"),
    )
