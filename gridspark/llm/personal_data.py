"""Find personal data in texts by labelers that vote, without hand-labelled examples.

Strict patterns find spans that are always reported.  Looser patterns propose
further ones.  Three labelers vote on every candidate: its form, a gazetteer and
the words before it.  Expectation-maximisation over the counts of votes
estimates how reliable each labeler is, and a logistic classifier trained on the
resulting probabilities decides which loose candidates are added.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.stored import small_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns.  A run is only tried from its start, or from where the last match ended, which finds the same
#: matches as trying every place but takes linear time; possessive repeats need no stack.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns: spelled-out addresses, numbers in usual groups that other digits follow, and national numbers.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[a-z0-9-]{1,63}+)++",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9])|(?<![0-9+(.-])\(?0[0-9]{1,4}+\)?(?:[ -][0-9]{2,5}+){2,4}+(?![0-9])",
}
#: What every match must hold besides.
CHECKS = {
    "email": "true",
    "ip": r"m rlike '^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:[.]|$)){4}$'",
    "card": """length(translate(m, ' -', '')) between 16 and 19 and aggregate(
        transform(split(reverse(translate(m, ' -', '')), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))),
        0, (a, d) -> a + d) % 10 = 0""",
    "phone": "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15",
}
#: Gazetteers: top-level domains, card issuers' digits, country codes and network numbers that no host has.
GAZETTEER = {
    "email": r"m rlike '(?i)(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au)[\\])]?$'",
    "ip": r"not m rlike '^0*(0|127|22[4-9]|2[3-5][0-9])[.]'",
    "card": "m rlike '^[3-6]'",
    "phone": r"m rlike '^([+](1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|[(]?0)'",
}
#: Words before a span that speak for its kind.
CUES = {"email": "mail|contact|write|kontakt|correo", "ip": "ip|host|server|address|adresse",
        "card": "card|visa|credit|karte|carte|tarjeta", "phone": "phone|tel|call|mobile|fax|ruf"}
CONTEXT_CHARS = 24
EM_STEPS = 25
#: Matches whose spans are gathered in one list.
GROUP = 128
_SPAN = "struct<kind:string,start:int,end:int,strict:boolean,form:int,known:int,context:int>"


def _spans(kind: str, pattern: str, strict: bool) -> str:
    """SQL for the matches of a pattern in ``text`` with their places and votes.

    Splitting the text at the matches gives the gaps between them, and the
    lengths of gaps and matches add up to the places.  Matches are gathered in
    groups, as adding to a list copies it.
    """
    quoted = "r'" + pattern + "'"
    vote = f"if({CHECKS[kind]}, {int(strict)}, -1)"
    found = f"zip_with(regexp_extract_all(text, {quoted}, 0), split(text, {quoted}, -1), (m, gap) -> named_struct('m', m, 'gap', gap))"
    group = f"""aggregate(slice(pieces, first, {GROUP}), named_struct('at', done.at, 'spans', cast(array() as array<{_SPAN}>)),
        (a, x) -> named_struct('at', a.at + length(x.gap) + coalesce(length(x.m), 0), 'spans',
            if(x.m is null, a.spans, array_append(a.spans, element_at(transform(array(x.m), m -> cast(named_struct(
                'kind', '{kind}', 'start', a.at + length(x.gap), 'end', a.at + length(x.gap) + length(m), 'strict', {str(strict).lower()},
                'form', {vote}, 'known', if({GAZETTEER[kind]}, 1, -1),
                'context', case when right(x.gap, {CONTEXT_CHARS}) rlike '(?i)({CUES[kind]})' then 1
                                when x.gap rlike '[\\\\p{{L}}0-9]$' then -1 else 0 end) as {_SPAN})), 1)))))"""
    return f"""element_at(transform(array({found}), pieces -> aggregate(sequence(1, size(pieces), {GROUP}),
        named_struct('at', 0, 'groups', cast(array() as array<array<{_SPAN}>>)),
        (done, first) -> element_at(transform(array({group}), g -> named_struct('at', g.at, 'groups', array_append(done.groups, g.spans))), 1),
        done -> flatten(done.groups))), 1)"""


def candidates() -> Column:
    """All candidates in the column ``text``, ordered by kind and place."""
    marks = {"email": "contains(text, '@')", "phone": "contains(text, '+')"}
    parts = [f"if({marks.get(k, f'''text rlike r'{p}' ''')}, {_spans(k, p, True)}, cast(array() as array<{_SPAN}>))" for k, p in STRICT.items()]
    parts += [f"if(text rlike r'{p}', {_spans(k, p, False)}, cast(array() as array<{_SPAN}>))" for k, p in LOOSE.items()]
    return F.expr(f"concat({', '.join(parts)})")


def reliabilities(counts: dict[tuple[int, int, int], int]) -> dict[tuple[int, int, int], float]:
    """Probability that a candidate is personal data, for each combination of the three votes (-1, 0 or 1)."""
    truth = {v: min(0.95, max(0.05, 0.5 + 0.3 * sum(v))) for v in counts}
    for _ in range(EM_STEPS):
        total = {y: sum(n * (p if y else 1 - p) for (v, n), p in zip(counts.items(), truth.values())) for y in (0, 1)}
        rate = {(y, j, x): (sum(n * (truth[v] if y else 1 - truth[v]) for v, n in counts.items() if v[j] == x) + 0.1) / (total[y] + 0.3)
                for y in (0, 1) for j in range(3) for x in (-1, 0, 1)}
        share = (total[1] + 1) / (total[0] + total[1] + 2)
        for v in counts:
            yes, no = (s * prod(rate[y, j, v[j]] for j in range(3)) for y, s in ((1, share), (0, 1 - share)))
            truth[v] = yes / (yes + no)
    return truth


def train_classifier(found: DataFrame) -> str:
    """An SQL condition on the fields of a span ``x``, learned from all candidates in the column ``spans``.

    Only the counts of each combination of votes, 27 at most for a kind, reach the driver.
    """
    votes = ["form", "known", "context"]
    counted = found.select(F.explode("spans").alias("x")).groupBy(*(F.col(f"x.{c}").alias(c) for c in ["kind", *votes])).count().collect()
    rows = []
    for kind in KINDS:
        counts = {(r["form"], r["known"], r["context"]): r["count"] for r in counted if r["kind"] == kind}
        for vote, p in reliabilities(counts).items():
            own = [float(kind == k) for k in KINDS]
            rows += [(*map(float, vote), *own, label, weight * counts[vote]) for label, weight in ((1.0, p), (0.0, 1 - p))]
    if not rows:
        return "false"
    names = [*votes, *KINDS]
    table = small_table(found.sparkSession, rows, ", ".join(f"{c} double" for c in [*names, "label", "weight"]))
    model = LogisticRegression(weightCol="weight", regParam=0.01).fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    terms = [f"{c!r}D * {v}" for c, v in zip(model.coefficients.toArray().tolist(), [*(f"x.{v}" for v in votes), *(f"int(x.kind = '{k}')" for k in KINDS)])]
    return f"{model.intercept!r}D + {' + '.join(terms)} > 0"


def find_personal_data(found: DataFrame) -> DataFrame:
    """Turn the column ``spans`` of candidates into the spans that count.

    Spans of strict patterns stay if they pass their kind's check; loose
    candidates stay if the classifier accepts them and no strict span of that
    kind overlaps them.  Order: kind, then place.
    """
    accepted = train_classifier(found)
    base = "filter(spans, x -> x.strict and x.form = 1)"
    more = f"filter(spans, x -> not x.strict and ({accepted}) and not exists({base}, b -> b.kind = x.kind and b.start < x.end and x.start < b.end))"
    rank = "array_position(array({}), {{}}.kind)".format(", ".join(f"'{k}'" for k in KINDS))
    return found.withColumn("spans", F.expr(f"""array_sort(concat({base}, {more}), (a, b) -> case
        when a.kind <> b.kind then int({rank.format('a')} - {rank.format('b')}) else a.start - b.start end)"""))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Other columns stay; null texts stay null.  Where spans of two kinds
    overlap, what the first leaves of the second is replaced as well.  Rows are
    written with their spans, so that no text is searched twice.
    """
    spans = F.coalesce(candidates(), F.expr(f"cast(array() as array<{_SPAN}>)"))
    found = stored(docs.select(F.struct("*").alias("row"), spans.alias("spans")), "redaction").withColumn("text", F.col("row.text"))
    # Places count from the start of a string, so each group of spans works on its own stretch of the text.
    group = """aggregate(g, named_struct('at', done.at, 'parts', cast(array() as array<string>)),
        (a, x) -> if(x.end <= a.at, a, named_struct('at', x.end, 'parts', concat(a.parts, array(
            substring(stretch, a.at - done.at + 1, greatest(x.start - a.at, 0)), concat('[', upper(x.kind), ']'))))),
        a -> named_struct('at', a.at, 'parts', array_append(done.parts, array_join(a.parts, ''))))"""
    text = F.expr(f"""element_at(transform(array(
        array_sort(spans, (a, b) -> case when a.start <> b.start then a.start - b.start else b.end - a.end end)), s -> aggregate(
            transform(sequence(1, size(s), {GROUP}), first -> slice(s, first, {GROUP})),
            named_struct('at', 0, 'parts', cast(array() as array<string>)),
            (done, g) -> element_at(transform(array(substring(text, done.at + 1, array_max(transform(g, x -> x.end)) - done.at)), stretch -> {group}), 1),
            done -> concat(array_join(done.parts, ''), substring(text, done.at + 1)))), 1)""")
    redacted = F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    return find_personal_data(found).select(*(redacted.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts of strict spans by kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(stored(docs.select("doc_id", candidates().alias("spans")), "personal-data"))
    strict = "filter(spans, x -> x.strict)"
    return found.select("doc_id", *(F.expr(f"cast(size(filter(spans, x -> x.strict and x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
                        F.sha2(_listed(strict), 256).alias("base_sha256"), _listed("spans").alias("spans"))
