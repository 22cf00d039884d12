"""Personal data and secrets in text.

Mails, IP addresses, card numbers and phone numbers are found by their form.  Other
codes, such as passwords, access tokens and identity numbers, need judgement: three
kinds of labelers vote on every code-like run, by its form (patterns), by a list of
words that name secrets (gazetteer), and by what surrounds it (context).  Expectation
maximisation estimates from all votes how reliable each labeler is and how likely each
combination of votes is a secret; a logistic span classifier is trained on those
likelihoods and on the run's form, and decides.

Spans are found by column expressions.  What reaches the driver is one row per
combination of votes and features, of which there are at most 256.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.expressions import let, matches_of
from starload.llm.texts import read_documents

# A match may start only where a run starts, or where the previous match ended; so a long
# run that is no match is read once.  Possessive groups keep the matcher from recursing.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Words that announce a secret or an identity number, in the languages of the corpus.
SECRET_NAMES = (
    "token|secret|password|passwd|pwd|passphrase|api.?key|access.?key|private.?key|credential|bearer|ssn|iban"
    "|social security|passport|passwort|kennwort|ausweis|mot de passe|jeton|contraseña|clave|pasaporte|dni"
)
# Any value after a secret's name, if it has a digit or follows = or :, up to the closing quote if it is in quotes;
# full stops, brackets and the like at its end are left out.
STOP = r"\s\"'<>,;.:!?)\]}"
NAMED = (
    r"(?<=[\s\"'=:(])(?:(?<=[=:][\s\"']{0,3})|(?=[^\s\"'<>,;]*+[0-9]))"
    rf"(?<=(?<!\p{{L}})(?iu:{SECRET_NAMES})[\s\"'=:(]{{1,6}})"
    rf"(?:(?<=[\"'])[^\"'\r\n]{{1,200}}+(?=[\"'])|(?:[^{STOP}]++|[.:!?)\]}}]++(?=[^{STOP}]))++)"
)
# A run of 8 or more code characters, starting where the run does, with a digit in it or quoted after = or :
PLAIN = (
    r"(?<![A-Za-z0-9_+/.@-])(?:(?<=[=:]\x20?[\"'])|(?=[A-Za-z_+/-]*+[0-9]))[A-Za-z0-9_+/-]{8,}+(?![.@][A-Za-z0-9])"
)
# Such runs joined by dots, as in signed web tokens; one of 16 or more tells them from hosts and numbers.
DOTTED = (
    r"(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_.-]*+[0-9])(?=(?:[A-Za-z0-9_-]{1,15}+\.)*+[A-Za-z0-9_-]{16})"
    r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++(?![@/][A-Za-z0-9])"
)
WEB_TOKEN = r"^eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\."
CODE = f"{NAMED}|{PLAIN}|{DOTTED}"
FEATURES = ("mixed", "spread", "named", "assigned", "quoted", "digits", "long", "hexadecimal")
LABELERS = FEATURES[:4]
ROUNDS = 50
# Characters in each block that a text is cut into for masking.
BLOCK = 4096


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' checksum fits, every second one from the right counting double."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: F.try_to_number(c, F.lit("9")).cast("int"))
    values = F.filter(values, lambda d: d.isNotNull())
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda a, d: a + d) % 10 == 0


def _by_length(digits: Column, least: int, most: int) -> Column:
    return F.length(digits).between(least, most)


BASE_KINDS = {
    "email": (EMAIL, "@", lambda value: F.lit(True)),
    "ip": (
        IP,
        ".",
        lambda value: F.forall(
            F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
            & (F.lpad(F.right(part, F.lit(3)), 3, "0") <= "255")
        ),
    ),
    "card": (
        CARD,
        "",
        lambda value: let(digits_of(value), lambda d: F.when(_by_length(d, 13, 19), passes_luhn(d)).otherwise(False)),
    ),
    "phone": (PHONE, "+", lambda value: _by_length(digits_of(value), 9, 15)),
}


def base_spans(text: Column) -> Column:
    """Struct with an array of (value, start, end, before) for each kind that its form alone tells."""
    has_digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")

    def of_kind(pattern: str, sign: str, valid: Callable[[Column], Column]) -> Column:
        possible = F.contains(text, F.lit(sign)) if sign == "@" else has_digit & F.contains(text, F.lit(sign))
        return F.when(possible, F.filter(matches_of(text, pattern), lambda m: valid(m["value"]))).otherwise(none)

    return F.struct(*(of_kind(*how).alias(kind) for kind, how in BASE_KINDS.items()))


def code_spans(text: Column) -> Column:
    """Code-like runs with the 40 characters before each."""
    return F.when(text.rlike("[0-9=:]"), matches_of(text, CODE, 40))


def features(span: Column) -> list[Column]:
    """The labelers' votes on a code-like run, then further traits of its form, all boolean."""
    value, before = span["value"], span["before"]
    return [
        value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("^[A-Za-z]+[0-9]{1,4}$"),
        value.rlike("[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        F.lower(before).rlike(rf"(?:^|[^\p{{L}}])(?:{SECRET_NAMES})[^\p{{L}}]*$"),
        before.rlike(r"[=:]\s*[\"']?$"),
        before.rlike("[\"']$"),
        ~value.rlike("[^0-9]"),
        F.length(value) >= 16,
        ~value.rlike("[^0-9a-fA-F]"),
    ]


def estimate_votes(votes: list[tuple[tuple[bool, ...], int]]) -> dict[tuple[bool, ...], float]:
    """The likelihood that each combination of votes marks a secret, given how often each occurs.

    Starts from labelers that are right in four of five cases and a tenth of runs secret,
    which also weigh as much as ten observations later on, so that classes can't swap.
    """
    hit, false, prior = [0.8] * len(LABELERS), [0.2] * len(LABELERS), 0.1
    likely: dict[tuple[bool, ...], float] = {}
    for _ in range(ROUNDS):
        for vote, _ in votes:
            yes = prior * math.prod(h if v else 1 - h for v, h in zip(vote, hit))
            no = (1 - prior) * math.prod(f if v else 1 - f for v, f in zip(vote, false))
            likely[vote] = yes / (yes + no)
        secret = sum(n * likely[v] for v, n in votes)
        other = sum(n * (1 - likely[v]) for v, n in votes)
        prior = (secret + 1) / (secret + other + 10)
        for i in range(len(LABELERS)):
            hit[i] = max(0.5, (sum(n * likely[v] for v, n in votes if v[i]) + 8) / (secret + 10))
            false[i] = min(0.5, (sum(n * (1 - likely[v]) for v, n in votes if v[i]) + 2) / (other + 10))
    return likely


def fit_classifier(rows: list[tuple[tuple[bool, ...], int]], steps: int = 2000) -> list[float]:
    """Weights of a logistic classifier, the constant last, for combinations of features and their counts."""
    likely = estimate_votes([(row[: len(LABELERS)], n) for row, n in rows])
    weights, total = [0.0] * (len(FEATURES) + 1), sum(n for _, n in rows) or 1
    # Each class weighs as much as the other, since secrets are rare.
    share = sum(n * likely[r[: len(LABELERS)]] for r, n in rows) / total
    for _ in range(steps if rows else 0):
        slope = [0.0001 * w for w in weights]
        for row, n in rows:
            inputs, target = [*row, True], likely[row[: len(LABELERS)]]
            guess = 1 / (1 + math.exp(-sum(w for w, x in zip(weights, inputs) if x)))
            pull = (1 - target) * guess / max(1 - share, 1e-9) - target * (1 - guess) / max(share, 1e-9)
            for i, x in enumerate(inputs):
                slope[i] += x * pull * n / total / 2
        weights = [w - s for w, s in zip(weights, slope)]
    return weights if rows else [0.0] * len(FEATURES) + [-1.0]


def train_on(docs: DataFrame, text: str = "text") -> list[float]:
    """Classifier weights learned from the votes on every code-like run of docs."""
    spans = docs.select(F.explode(code_spans(F.col(text))).alias("span"))
    votes = spans.select(F.array(*features(F.col("span"))).alias("features")).groupBy("features").count()
    return fit_classifier(sorted((tuple(r[0]), r[1]) for r in votes.collect()))


def find_personal_data(docs: DataFrame, text: str = "text", result: str = "personal_data") -> DataFrame:
    """docs with a struct column of spans by kind: email, ip, card, phone and secret.

    A span has value, start, end and before.  Secrets that overlap a span of another kind are
    left out.  A null or empty text has no spans.
    """
    weights = train_on(docs, text)
    whole = F.coalesce(text, F.lit(""))

    def is_secret(span: Column) -> Column:
        score = F.lit(weights[-1])
        for weight, feature in zip(weights, features(span)):
            score += F.when(feature, weight).otherwise(0.0)
        # A signed web token is a secret wherever it stands, and so is what is assigned to a secret's
        # name, unless it may be a word of prose.
        _, _, named, assigned, quoted, *_ = features(span)
        return (score > 0) | span["value"].rlike(WEB_TOKEN) | (named & assigned & (quoted | span["value"].rlike("[0-9]")))

    def repeated(codes: Column) -> Column:
        """The secrets, and other places of those that are too long to be a common word or number."""
        known = lambda secrets, c: F.exists(secrets, lambda s: (s["value"] == c["value"]) & ((F.length(c["value"]) >= 8) | (s["start"] == c["start"])))
        return let(F.filter(codes, is_secret), lambda secrets: F.when(F.size(secrets) > 0, F.filter(codes, lambda c: known(secrets, c))))

    def add_secrets(base: Column) -> Column:
        others = F.concat(*(base[k] for k in BASE_KINDS))
        apart = lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
        secrets = F.filter(let(code_spans(whole), repeated), apart)
        none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
        return F.struct(*(base[k].alias(k) for k in BASE_KINDS), F.coalesce(secrets, none).alias("secret"))

    return docs.withColumn(result, let(base_spans(whole), add_secrets))


def replace_spans(text: Column, spans: Column) -> Column:
    """text with each span (start, end, mask) replaced by its mask, and nothing else changed.

    Of spans that overlap, the first one's mask stands for all.  The text is cut into blocks
    once, so that the parts between spans are found without reading it from its start.
    """

    def join(found: Column, span: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["mask"].alias("mask"))
        overlap = F.coalesce(span["start"] < last["end"], F.lit(False))
        return F.when(overlap, F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(longer))).otherwise(F.concat(found, F.array(span)))

    def rebuild(blocks: Column, found: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substring(near, start - first * BLOCK + 1, end - start)

        begin = lambda i: F.when(i > 0, F.get(found, i - 1)["end"]).otherwise(0)
        parts = F.transform(found, lambda span, i: F.concat(between(begin(i), span["start"]), span["mask"]))
        return F.concat(F.array_join(parts, ""), between(F.element_at(found, -1)["end"], F.length(text)))

    none = F.array().cast("array<struct<start:int,end:int,mask:string>>")
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    joined = lambda: F.aggregate(F.array_sort(spans), none, join)
    masked = let(blocks, lambda cut: let(joined(), lambda found: rebuild(cut, found)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with every found span of its text replaced by its kind in brackets, such as [email]."""
    found = find_personal_data(docs, text, "_found")
    mask = lambda kind: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind}]").alias("mask"))
    spans = F.concat(*(F.transform(F.col("_found")[kind], mask(kind)) for kind in [*BASE_KINDS, "secret"]))
    return found.withColumn("_spans", spans).withColumn(text, replace_spans(F.col(text), F.col("_spans"))).drop("_found", "_spans")


def spans_text(found: Column, kinds) -> Column:
    """kind:start:end of every span, by kind and then start, joined by commas."""
    one = lambda k: F.transform(found[k], lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
    return F.array_join(F.concat(*map(one, kinds)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(F.size(spans[k]).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(spans_text(spans, BASE_KINDS), 256).alias("base_sha256"),
        spans_text(spans, [*BASE_KINDS, "secret"]).alias("spans"),
    )
