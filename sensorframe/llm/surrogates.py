"""PII pseudonymisation: replace names, addresses, numbers and credentials with synthetic values of the same kind.

A surrogate preserves the format, script and gender of the original, so the text still reads naturally. It is derived
from a secret key and cannot be traced back without it. The mapping is one-to-one across the corpus: all mentions of
an entity get the same surrogate regardless of formatting, and no two entities share one.

Only built-in Spark functions are used, so no Python runs on the executors. The key is passed to tasks as data to keep
it out of query plans and logs. It is stored with the original-to-surrogate mapping in a temporary folder that is
deleted as soon as the replacements have been computed.
"""

import functools
import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm.names import (
    CAPITALISED_WORD_PATTERN,
    GIVEN_NAMES,
    WORD_START_PATTERN,
    GivenNames,
    extract_person_names,
    stem_name,
)
from sensorframe.operators.skew import skew_join, unique_column_name
from sensorframe.storage import (
    enable_checkpoints,
    create_scratch_folder,
    temporary_folder,
)

log = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.sensorframe.surrogateSecret"
DEMO_SECRET = "for trial runs only"
MAX_ATTEMPTS = 48
# A surrogate may grow by one character each time it has collided this many times.
ATTEMPTS_PER_LENGTH = 4
# Attempts to map an unlisted given name to an unused listed name before falling back to a synthetic one.
NAME_LIST_ATTEMPTS = 2

# PII_PATTERNS entries are (kind, head, core, tail). Only the core is replaced, and the first match wins.
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
COUNTRY_CODE_PATTERN = (
    r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?"""
)
NAME_WORD_PATTERN = r"\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|['’]\p{Lu})?\p{Ll}{1,30}+(?!\p{L})"
STREET_NAME_PATTERN = rf"{NAME_WORD_PATTERN}(?:[ -]{NAME_WORD_PATTERN}){{0,2}}"
HOUSE_NUMBER_PATTERN = r"[1-9]\d{0,4}[A-Za-z]?"
# Street types by position: after the name, compounded with the name, between number and name, and before both.
STREET_SUFFIXES = "Street|Avenue|Road|Boulevard|Lane|Drive|St|Ave|Rd|Blvd"
STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee|platz|weg|straat"
STREET_INFIXES = "rue|avenue|boulevard"
STREET_PREFIXES = r"Calle|Avenida|Piazza|Via|Rua|улица|ул\."
# The most common Chinese family names, and the honorifics that follow a name.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭"
HAN_TITLES = "先生|女士|小姐|教授|博士|医生"
PII_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}\p{N}])",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        r"\p{L}{2,24}",
    ),
    ("secret", "(?:AKIA|ASIA)", "[A-Z0-9]{16}", ""),
    ("secret", "(?:gh[opsur]_|sk_live_|xox[bp]-)", "[A-Za-z0-9-]{20,}", ""),
    (
        "secret",
        rf"""{SECRET_ASSIGNMENT_PATTERN}["']""",
        r"""[^\s"']{5,}[A-Za-z0-9]""",
        "",
    ),
    (
        "secret",
        SECRET_ASSIGNMENT_PATTERN,
        r"""(?=[^\s"'\d]*+\d)[^\s"']{5,}[A-Za-z0-9]""",
        "",
    ),
    ("secret", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]++", "-----END"),
    ("iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?", ""),
    ("card", "", r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}", ""),
    ("ssn", "", r"\d{3}-\d{2}-\d{4}", ""),
    ("ipv4", r"(?<!\d\.)", rf"(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}", r"(?!\.\d)"),
    (
        "ipv6",
        "",
        rf"(?:{HEXTET_PATTERN}:){{2}}(?:(?:{HEXTET_PATTERN}:){{5}}{HEXTET_PATTERN}|(?:{HEXTET_PATTERN}:){{0,4}}(?::{HEXTET_PATTERN}){{1,5}})",
        "",
    ),
    (
        "ipv6",
        "",
        rf"(?=[A-Fa-f]*\d)[23Ff][0-9A-Fa-f]{{3}}:(?::{HEXTET_PATTERN}){{1,6}}",
        "",
    ),
    ("mac", "", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}", ""),
    ("phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", ""),
    ("phone", rf"\+{COUNTRY_CODE_PATTERN}", r"(?:[ ()-]{0,2}\d){7,12}", ""),
    ("phone", r"(?<!\d[ -])0", r"[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{4}", r"(?![ -]\d)"),
    ("name", "", rf"[{HAN_FAMILY_NAMES}]\p{{IsHan}}{{0,2}}?", f"(?:{HAN_TITLES})"),
    (
        "address",
        "",
        f"{HOUSE_NUMBER_PATTERN} {STREET_NAME_PATTERN}",
        f" (?:{STREET_SUFFIXES})",
    ),
    (
        "address",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{5,30}}+(?<={STREET_COMPOUND_SUFFIXES}) {HOUSE_NUMBER_PATTERN}",
        "",
    ),
    (
        "address",
        "",
        f"{HOUSE_NUMBER_PATTERN},? (?:{STREET_INFIXES}) (?:de la |des? |du )?{STREET_NAME_PATTERN}",
        "",
    ),
    (
        "address",
        f"(?:{STREET_PREFIXES}) (?:de la |del? |d[aio] )?+",
        f"{STREET_NAME_PATTERN},? {HOUSE_NUMBER_PATTERN}",
        "",
    ),
)
ANY_PII_PATTERN = "|".join(
    f"{head}(?:{core}){tail}" for _, head, core, tail in PII_PATTERNS
)
STRUCTURED_PII_PATTERN = f"(?<![A-Za-z0-9])(?:{ANY_PII_PATTERN})(?![A-Za-z0-9])"
# In a text that contains person names, every capitalised word is a candidate mention.
STRUCTURED_PII_OR_NAME_PATTERN = (
    f"{STRUCTURED_PII_PATTERN}|{WORD_START_PATTERN}{CAPITALISED_WORD_PATTERN}"
)

# Suffixes that indicate the gender of an unlisted name. The suffix is preserved and only the stem is replaced.
NAME_SUFFIXES = (
    "ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|ska|ski|dóttir|son|ος|ης|ας|ου|[aoаяηα]"
)

# Each character is replaced with one from the first ALPHABETS entry whose pattern matches it.
DIGITS = "0123456789"
ALPHABETS = (
    (r"\p{N}", DIGITS),
    ("[aeiouyà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρστφχ"),
    (r"\p{IsHan}", HAN_FAMILY_NAMES),
    (r"\p{IsHiragana}", "あかきくさしたちなのはまみやゆり"),
    (r"\p{IsKatakana}", "アカキクサシタチナノハマミヤユリ"),
    (r"\p{IsHangul}", "김이박최정강조윤장임한오서신권민"),
    (r"\p{IsArabic}", "بتجحدرزسشعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטכלמנספקרש"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsThai}", "กขคงจชดตทนบปพมรส"),
)
CONSONANTS = "bcdfghklmnprstvwz"
# Synthetic names alternate consonants and vowels from the original's script.
SYLLABLE_TEMPLATES = {"Latin": "ba", "Cyrillic": "ба", "Greek": "βα"}
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced, along with the kind and offsets of each replacement.

    The key is read from the session's `spark.sensorframe.surrogateSecret`. If it is unset, a public demo key is used.
    """
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can match these surrogates to guessed originals.",
            SECRET_CONF_KEY,
        )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return pseudonymise(documents, key or DEMO_SECRET).withColumn(
        "n_entities", F.size("entities").cast("long")
    )


def pseudonymise(
    documents: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `text` and add an `entities` array with each mention's `kind`, `start`, `end` and `surrogate`.

    Offsets are in code points of the original text. All rows and other columns are preserved. Texts without PII,
    including null and empty texts, are unchanged and have no entities. Identical texts produce identical results
    regardless of their ids.
    """
    spark = documents.sparkSession
    enable_checkpoints(spark)
    with temporary_folder(spark):
        mentions = _materialise_to_scratch(find_mentions(documents, given_names))
        pii_mentions = mentions.filter(F.col("value").isNotNull())
        entities = pii_mentions.groupBy("kind", "value").agg(
            F.mode("gender", deterministic=True).alias("gender")
        )
        mapped_mentions = pii_mentions.join(
            assign_surrogates(entities, key, given_names), ["kind", "value"]
        )
        edit = F.struct(
            "start",
            "end",
            "kind",
            F.concat("head", _format_mention_surrogate(), "tail").alias("surrogate"),
        )
        noop_edits = mentions.filter(F.col("value").isNull()).select(
            "text_digest", F.struct("start").alias("edit")
        )
        edits = (
            mapped_mentions.select("text_digest", "has_people", edit.alias("edit"))
            .unionByName(noop_edits, allowMissingColumns=True)
            .groupBy("text_digest")
            .agg(
                F.bool_or("has_people").alias("has_people"),
                F.array_sort(F.collect_list("edit")).alias("edits"),
            )
            .filter(F.col("has_people").isNotNull())
            .select("text_digest", F.struct("has_people", "edits"))
            .checkpoint()
        )

    # Splitting on the same pattern extracts the text between mentions in one pass, regardless of their number.
    originals, gaps = _split_on_candidates(F.col("entities.has_people"))
    replacements = F.zip_with(
        "entities.edits.surrogate", originals, lambda new, old: F.coalesce(new, old)
    )
    segments = F.zip_with(
        gaps, replacements, lambda gap, mention: F.concat_ws("", gap, mention)
    )
    entities = F.filter("entities.edits", lambda edit: edit.surrogate.isNotNull())
    digest_col = unique_column_name("text_digest", documents)
    hashed_documents = documents.drop("entities").withColumn(digest_col, F.md5("text"))
    return (
        skew_join(
            hashed_documents, edits.toDF(digest_col, "entities"), [digest_col], "left"
        )
        .withColumn(
            "text",
            F.when(F.col("entities").isNull(), F.col("text")).otherwise(
                F.array_join(segments, "")
            ),
        )
        .withColumn("entities", F.coalesce(entities, F.array()))
        .drop(digest_col)
    )


def find_mentions(
    documents: DataFrame, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return one row per candidate mention in each distinct text, with its `kind`, offsets and normalised `value`.

    Every capitalised occurrence of a word from a person's name in the same text is a mention, so a later "BERG"
    resolves to "Anna Berg". Other capitalised words, and card-like numbers that fail the Luhn check, have a null
    value and are not replaced.
    """
    has_people = F.size("names") > 0
    originals, gaps = _split_on_candidates(has_people)
    texts = _materialise_to_scratch(
        documents.select(
            "text",
            F.explode(F.array(extract_person_names(F.col("text"), given_names))).alias(
                "names"
            ),
        )
        .filter(has_people | F.col("text").rlike(STRUCTURED_PII_PATTERN))
        .select(
            F.md5("text").alias("text_digest"),
            "names",
            originals.alias("mention"),
            F.transform(gaps, lambda gap: F.length(gap)).alias("gap"),
        )
        .dropDuplicates(["text_digest"])
    )

    def parse_mention(kind: str, head: str, core: str, tail: str) -> Column:
        anchored_pattern = rf"\A({head})({core})({tail})\z"
        head, core, tail = (
            F.regexp_extract("mention", anchored_pattern, group) for group in (1, 2, 3)
        )
        fields = F.struct(
            F.lit(kind).alias("kind"),
            head.alias("head"),
            core.alias("core"),
            tail.alias("tail"),
        )
        return F.when(F.col("mention").rlike(anchored_pattern), fields)

    offset_window = (
        Window.partitionBy("text_digest")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parsed_mention = F.coalesce(
        *(parse_mention(*pattern) for pattern in PII_PATTERNS),
        parse_mention("word", "", "(?s:.+)", ""),
    )
    candidates = (
        texts.select(
            "text_digest",
            has_people.alias("has_people"),
            F.posexplode(F.arrays_zip("mention", "gap")),
        )
        .select("text_digest", "has_people", "pos", "col.*")
        .dropna(subset="mention")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("mention")).over(offset_window)
        )
        .withColumn("start", F.col("end") - F.length("mention"))
        .select(
            "text_digest",
            "has_people",
            "start",
            "end",
            F.inline(F.array(parsed_mention)),
        )
    )

    # Resolve each word to the name it matches exactly, falling back to another form with the same stem.
    name_forms = (
        texts.select("text_digest", F.inline("names"))
        .groupBy("text_digest", stem_name(F.col("name")).alias("stem"))
        .agg(F.collect_set("name").alias("forms"), F.min("gender").alias("gender"))
    )
    kind, lower_core = F.col("kind"), F.lower("core")
    name = F.when(F.array_contains("forms", lower_core), lower_core).otherwise(
        F.array_min("forms")
    )
    normalised = F.regexp_replace(
        F.when(kind == "word", name).otherwise(lower_core), NON_ALPHANUMERIC_PATTERN, ""
    )
    value = (
        F.when(kind.isin("ipv4", "secret"), F.col("core"))
        .when(
            kind == "ipv6",
            F.regexp_replace(
                F.array_join(_expand_ipv6_groups(lower_core), ":"), r"\b0+\B", ""
            ),
        )
        .when(kind == "card", F.when(_luhn_checksum(normalised) % 10 == 0, normalised))
        .otherwise(normalised)
    )
    return (
        candidates.withColumn("stem", stem_name(lower_core))
        .join(name_forms, ["text_digest", "stem"], "left")
        .withColumns(
            {"value": value, "kind": F.when(kind == "word", "name").otherwise(kind)}
        )
        .drop("stem", "forms")
    )


def assign_surrogates(
    entities: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Assign each distinct `kind` and `value`, with a nullable `gender`, a `surrogate` that is unique within its kind.

    Listed given names are permuted within their script and gender. All other surrogates are generated and must not
    equal a real value. On a collision, the lowest value keeps the surrogate and the others retry. Fixed-width numbers
    cannot grow to avoid collisions: if any is still unassigned after `max_attempts`, the job fails rather than give
    two entities the same surrogate.
    """
    spark = entities.sparkSession
    secret = _load_secret_column(spark, key)
    entities = _materialise_to_scratch(entities)

    name_lists = F.lit([names.lower().split() for names in given_names.values()])
    permutation_window = Window.partitionBy("line").orderBy("lot")
    name_mapping = (
        spark.range(1)
        .select(F.posexplode(name_lists).alias("line", "names"))
        .select("line", F.lit("name").alias("kind"), F.explode("names").alias("value"))
        .groupBy("kind", "value")
        .agg(F.min("line").alias("line"))
        .withColumn("lot", F.sha2(F.concat(secret, "value"), 256))
        .select(
            "kind",
            "value",
            F.coalesce(
                F.lead("value").over(permutation_window),
                F.first("value").over(permutation_window),
            ),
        )
        .toDF("kind", "value", "surrogate")
    )
    assignments = [
        _materialise_to_scratch(
            entities.join(name_mapping, ["kind", "value"]).select(*name_mapping.columns)
        )
    ]
    pending = entities.join(assignments[0], ["kind", "value"], "left_anti")
    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    # Reserved surrogates have a null `value`, so they sort first and outrank any colliding proposal.
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("value")
    for attempt in range(max_attempts):
        reserved = reserved.unionByName(assignments[-1].drop("value"))
        proposals = _materialise_to_scratch(
            _propose_surrogates(pending, secret, attempt, given_names)
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", F.row_number().over(collision_window) == 1)
            .dropna(subset="value")
        )
        assignments.append(proposals.filter(F.col("won")).select(*name_mapping.columns))
        pending = proposals.filter(~F.col("won")).select("kind", "value", "gender")
        if pending.isEmpty():
            return functools.reduce(DataFrame.unionByName, assignments)
    raise RuntimeError(
        f"There are too few free surrogates of the kind '{pending.first().kind}'."
    )


def _materialise_to_scratch(df: DataFrame) -> DataFrame:
    """Materialise `df` in a scratch folder that, unlike a checkpoint, is deleted when the enclosing block exits."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _load_secret_column(spark: SparkSession, key: str) -> Column:
    """Return the key's digest as a scalar subquery on a scratch file, since a literal would leak into query plans."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{create_scratch_folder(spark)}/key")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(hashlib.sha256(key.encode()).hexdigest().encode())
    finally:
        stream.close()
    return spark.read.text(path.toString()).toDF("key").scalar()


def _split_on_candidates(has_people: Column) -> tuple[Column, Column]:
    """Return the candidate mentions in `text` and the gaps before, between and after them."""
    patterns = (STRUCTURED_PII_OR_NAME_PATTERN, STRUCTURED_PII_PATTERN)
    matches = [F.regexp_extract_all("text", F.lit(pattern), 0) for pattern in patterns]
    gaps = [F.split("text", pattern) for pattern in patterns]
    return F.when(has_people, matches[0]).otherwise(matches[1]), F.when(
        has_people, gaps[0]
    ).otherwise(gaps[1])


def _propose_surrogates(
    entities: DataFrame, secret: Column, attempt: int, given_names: GivenNames
) -> DataFrame:
    """Generate a candidate `surrogate` for each entity, seeded by the key and the attempt number."""
    kind, value, stem, seed, drawn = (
        F.col(name) for name in ("kind", "value", "stem", "seed", "drawn")
    )
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def sample_index(position: Column, n_options: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.sha2(F.concat(seed, position), 256)), n_options
        ).cast("int")

    def randomise_character(character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        hex_alphabet = F.when(
            F.col("is_hexadecimal") & lowercase.between("a", "f"), "abcdef"
        )
        class_alphabets = (
            F.when(lowercase.rlike(pattern), letters) for pattern, letters in ALPHABETS
        )
        alphabet = F.coalesce(hex_alphabet, *class_alphabets, F.lit(CONSONANTS))
        replacement = F.substr(
            alphabet, sample_index(position, F.length(alphabet)) + 1, F.lit(1)
        )
        cased = F.when(lowercase == character, replacement).otherwise(
            F.upper(replacement)
        )
        return F.when(character.rlike(NON_ALPHANUMERIC_PATTERN), character).otherwise(
            cased
        )

    def randomise_octet(octet: Column, position: Column) -> Column:
        width = F.least(F.length(octet) + extra_length, F.lit(3))
        min_octet = F.element_at(F.lit([1, 10, 100]), width)
        max_octet = F.element_at(F.lit([9, 99, 223]), width)
        return (min_octet + sample_index(position, max_octet - min_octet + 1)).cast(
            "string"
        )

    # Preserve the first digit, which identifies the card network or phone line type, and compute valid checksums.
    number = F.concat(value.substr(1, 1), F.substr(drawn, F.lit(2)))
    card_body = F.substr(number, F.lit(1), F.length(number) - 1)
    card = F.concat(
        card_body, F.pmod(-_luhn_checksum(F.concat(card_body, F.lit("0"))), F.lit(10))
    )
    country = value.substr(1, 2)
    account = F.substr(drawn, F.lit(5))
    iban = F.concat(
        country,
        F.lpad(98 - _mod_97(F.concat(account, country, F.lit("00"))), 2, "0"),
        account,
    )

    # Preserve the street type in addresses, and avoid a leading zero in the house number.
    street_type_pattern = (
        rf"(?:{STREET_COMPOUND_SUFFIXES})(?=\d)|(?<=\d[a-z]?)(?:{STREET_INFIXES})"
    )
    with_street_type = F.overlay(
        drawn,
        F.regexp_substr(value, F.lit(street_type_pattern)),
        F.regexp_instr(value, F.lit(street_type_pattern)),
    )
    address = F.regexp_replace(F.coalesce(with_street_type, drawn), r"(?<!\d)0", "1")

    # Map a given name of known gender to a listed name, falling back to a synthetic name with a listed name's suffix.
    name_pool = F.lit(None)
    for (script, gender), names in given_names.items():
        is_match = value.rlike(rf"^\p{{Is{script}}}") & (F.col("gender") == gender)
        name_pool = F.when(is_match, " ".join(names.lower().split())).otherwise(
            name_pool
        )
    sampled_name = F.get(
        F.split(name_pool, " "),
        sample_index(F.lit(-1), F.size(F.split(name_pool, " "))),
    )
    syllables = F.left(
        drawn, F.greatest(F.floor(F.length(drawn) / 2) * 2 - 2, F.lit(2)).cast("int")
    )
    given_name = (
        sampled_name
        if attempt < NAME_LIST_ATTEMPTS
        else F.concat(syllables, F.right(sampled_name, F.lit(3)))
    )
    surrogate = (
        F.when(kind == "card", card)
        .when(kind == "address", address)
        .when(kind == "iban", iban)
        .when(kind.isin("phone", "ssn"), number)
        .when(
            kind == "ipv4",
            F.array_join(F.transform(F.split(value, r"\."), randomise_octet), "."),
        )
        .when(
            kind == "ipv6",
            F.array_join(
                F.zip_with(F.split(value, ":"), F.split(drawn, ":"), _mimic_ipv6_group),
                ":",
            ),
        )
        .when((kind == "name") & name_pool.isNotNull(), given_name)
        .otherwise(F.concat(drawn, F.substr(value, F.length(stem) + 1)))
    )

    # Seed names by their stem so that the male and female forms of a family name stay related.
    name_stem = F.regexp_extract(value, f"^(.{{1,2}}.*?)(?:{NAME_SUFFIXES})?$", 1)
    syllable = F.coalesce(
        *(
            F.when(value.rlike(rf"^\p{{Is{script}}}"), pair)
            for script, pair in SYLLABLE_TEMPLATES.items()
        )
    )
    template = (
        F.when(
            kind == "name",
            F.rpad(
                F.lit(""), F.length(stem) + extra_length, F.coalesce(syllable, stem)
            ),
        )
        .when(
            kind.isin("email", "secret", "address"),
            F.concat(stem, F.lit(("an" * extra_length)[:extra_length])),
        )
        .otherwise(stem)
    )
    # Emit these through a generator (`inline`) so Spark evaluates them once per entity rather than once per character.
    entity_fields = F.struct(
        F.sha2(F.concat_ws("\n", "secret", kind, stem, F.lit(attempt)), 256).alias(
            "seed"
        ),
        (kind.isin("secret", "ipv6", "mac") & value.rlike("^[0-9A-Fa-f:-]+$")).alias(
            "is_hexadecimal"
        ),
    )
    return (
        entities.withColumns(
            {
                "stem": F.when(kind == "name", name_stem).otherwise(value),
                "secret": secret,
            }
        )
        .select("*", F.inline(F.array(entity_fields)))
        .withColumn(
            "drawn",
            F.array_join(F.transform(F.split(template, ""), randomise_character), ""),
        )
        .select("kind", "value", "gender", surrogate.alias("surrogate"))
    )


def _mimic_ipv6_group(original: Column, drawn: Column) -> Column:
    """Return a surrogate IPv6 group that is zero if the original is, and otherwise has the same number of digits."""
    return F.when(original == "0", original).otherwise(
        F.regexp_replace(drawn, "^0", "1")
    )


def _expand_ipv6_groups(address: Column) -> Column:
    """Split an IPv6 address into its eight groups, expanding `::` to zeros."""
    zeros = F.concat(
        F.repeat(F.lit(":0"), 8 - F.regexp_count(address, F.lit("[^:]+"))), F.lit(":")
    )
    return F.split(F.replace(address, F.lit("::"), zeros), ":")


def _format_mention_surrogate() -> Column:
    """Format a mention's `surrogate` to match its original `core`."""
    kind = F.col("kind")
    core = F.col("core")
    surrogate = F.col("surrogate")

    suffix = F.substr(F.lower(core), F.length(stem_name(F.lower(core))) + 1)
    is_inflected = F.regexp_replace(
        F.lower(core), NON_ALPHANUMERIC_PATTERN, ""
    ) != F.col("value")
    name = F.when(is_inflected, F.concat(stem_name(surrogate), suffix)).otherwise(
        surrogate
    )

    groups = F.split(core, ":")

    def format_ipv6_group(group: Column, index: Column) -> Column:
        gap_position = F.array_position(groups, "")
        expanded_index = F.when(
            (gap_position > 0) & (index >= gap_position), index + 8 - F.size(groups)
        ).otherwise(index)
        return F.lpad(
            F.get(F.split(surrogate, ":"), expanded_index), F.length(group), "0"
        )

    ipv6_address = F.array_join(F.transform(groups, format_ipv6_group), ":")
    return (
        F.when(kind.isin("ipv4", "secret"), surrogate)
        .when(
            kind == "name",
            F.when(core == F.upper(core), F.upper(name)).otherwise(F.initcap(name)),
        )
        .when(
            kind == "ipv6",
            F.when(core == F.lower(core), ipv6_address).otherwise(
                F.upper(ipv6_address)
            ),
        )
        .otherwise(_apply_original_format("core", "surrogate"))
    )


def _apply_original_format(original: str, surrogate: str) -> Column:
    """Apply the original's punctuation, whitespace and capitalisation to the surrogate's letters and digits."""

    def append_character(acc: Column, character: Column) -> Column:
        replacement = F.substr(surrogate, acc.used + 1, F.lit(1))
        is_separator = character.rlike(NON_ALPHANUMERIC_PATTERN)
        formatted = (
            F.when(is_separator, character)
            .when(character.rlike(r"\p{Lu}"), F.upper(replacement))
            .otherwise(replacement)
        )
        return F.struct(
            F.concat(acc.text, formatted).alias("text"),
            (acc.used + (~is_separator).cast("int")).alias("used"),
        )

    initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(
        F.split(original, ""),
        initial_state,
        append_character,
        lambda acc: F.concat(acc.text, F.substr(surrogate, acc.used + 1)),
    )


def _luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum of a card number, which is a multiple of 10 if the number is valid."""
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, DIGITS, "0246813579")
        ).otherwise(digit),
    )
    return F.aggregate(
        weighted_digits, F.lit(0), lambda acc, digit: acc + digit.try_cast("int")
    )


def _mod_97(characters: Column) -> Column:
    """Compute the mod-97 remainder used for IBAN check digits, mapping letters to the values 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).try_cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), update_remainder)
