"""Detect person names using context cues and lists of common names.

The regex patterns are static. They only match sequences of capitalised words, which are then looked up in the lists.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type GivenNames = Mapping[tuple[str, str], str]

# Common given names by script and gender.
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): """
        Aisha Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima
        Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie
        Mary Mei Michelle Monika Nancy Olga Olivia Patricia Priya Rebecca Sandra Sarah Sophie Susan Ursula Yuko
        Zeynep""",
    ("Latin", "male"): """
        Ahmed Alexander Ali Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward George Giovanni Hans
        Henry Hiroshi Ivan Jacques James Javier John José Joseph Joshua Juan Kevin Klaus Luis Lukas Matthew Mehmet
        Michael Mohammed Muhammad Omar Paul Pedro Peter Pierre Piotr Rahul Richard Robert Stefan Steven Thomas Wei
        William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Common family names, and suffixes that identify unlisted ones.
FAMILY_NAMES = """
    Chen Davis Dubois Garcia Gonzalez Johnson Jones Khan Kim Kumar Liu Lopez Miller Müller Nguyen Patel Rodriguez Rossi
    Sato Schmidt Silva Singh Smith Taylor Wang Williams Wilson Zhang"""
FAMILY_NAME_SUFFIXES = "[ео]ва?|ск(?:ий|ая)|ov[aá]|wsk[ai]|sson|dóttir|escu|oğlu|πουλος"
TITLES = {
    "female": "Mrs|Ms|Miss|Madame|Mme|Mlle|Frau|Señora|Sra|Г-жа",
    "male": "Mr|Sir|Monsieur|Herrn?|Señor|Sr|Г-н",
    None: "Dr|Prof|Professor",
}
INTRODUCTION_CUES = "[Mm]y name is|[Ii]ch heiße|m['’]appelle|[Mm]e llamo|зовут"
# Weaker cues, which only apply directly before (prefix) or after (suffix) a full name.
PREFIX_CUES = (
    "Dear|[Nn]ame:|From:|To:|Cc:|Author:|Signed:?|[Cc]ontact:?|[Pp]atient:?|[Rr]egards,|Sincerely,|"
    "[Ww]ritten by|[Ss]igned by|[Pp]osted by|[Aa]ccording to|Liebe|Lieber|Cher|Chère|Estimad[ao]"
)
SUFFIX_CUES = r" (?:said|says|wrote|told|asked|replied|was born|sagte|schrieb|dijo|a dit|сказала?)(?!\p{L})|, aged \d"
# Words that mark a weakly cued match as an organisation or job title rather than a person.
NON_PERSON_WORDS = "The|Bank|Company|Corp|Council|Customer|Department|Group|Inc|Ltd|Manager|Office|Support|Team|University"
NAME_PARTICLES = "von|van de[nr]|van|de la|del?|d[aiu]|dos|bin|ibn|al"
# Words that must not be mistaken for the family name in the "Family, Given" format.
GREETINGS = "Bye Cheers Hello Hey Hi No Oh Okay Please Regards Sincerely Sorry Thanks Welcome Well Yes"
# Grammatical case endings of Russian names.
INFLECTION_PATTERN = r"(?<=\p{L}{3})(?:ой|ей|ом|ем|ым|[аеийуыьюя])$"

TITLE_PATTERN = rf"(?:{'|'.join(TITLES.values())})\b"
CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:(?:\p{Ll}{1,2}\p{Lu}|['’]\p{Lu})?\p{Ll}++|['’]?\p{Lu}++)(?![\p{L}\p{N}])"
)
WORD_START_PATTERN = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
NAME_PATTERN = rf"(?!{TITLE_PATTERN}){CAPITALISED_WORD_PATTERN}"
INITIALS_PATTERN = r"(?:\p{Lu}\. ?)*+"
PARTICLE_PATTERN = rf"(?:(?:{NAME_PARTICLES})[ -])?"
NAME_CONTINUATION_PATTERN = (
    rf"(?:[ -]{INITIALS_PATTERN}{PARTICLE_PATTERN}{NAME_PATTERN})"
)
CONTEXT_CUE_PATTERN = (
    rf"(?={NAME_PATTERN}{NAME_CONTINUATION_PATTERN})(?!(?:{NAME_PATTERN} ){{0,3}}(?:{NON_PERSON_WORDS})\b)"
    rf"(?:(?<=\b(?:{PREFIX_CUES})\s{{1,2}})|(?={NAME_PATTERN}{NAME_CONTINUATION_PATTERN}(?:{SUFFIX_CUES})))"
)
PERSON_CUE_PATTERN = rf"(?:(?:{TITLE_PATTERN}\.? )++|(?<=(?:{INTRODUCTION_CUES}) )|{CONTEXT_CUE_PATTERN})"
CUED_NAME_PATTERN = rf"{WORD_START_PATTERN}{PERSON_CUE_PATTERN}{INITIALS_PATTERN}{PARTICLE_PATTERN}{NAME_PATTERN}{NAME_CONTINUATION_PATTERN}*+"
UNCUED_NAME_PATTERN = rf"{WORD_START_PATTERN}{NAME_PATTERN}(?:{NAME_CONTINUATION_PATTERN}++|, {NAME_PATTERN}(?![ -]\p{{L}}{{2}}|{NAME_CONTINUATION_PATTERN}))"


def extract_person_names(text: Column, given_names: GivenNames = GIVEN_NAMES) -> Column:
    """Extract person name tokens from text, each as a lower-case `name` with the `gender` implied by a title, if any.

    Matches any sequence of capitalised words that follows a title or introduction, or starts with a listed given
    name. Also matches the last two words of a sequence ending in a family name, and the "Family, Given" format with a
    listed given name. Unlisted words match when two or more follow a cue such as "Dear", as do the last two before a
    cue such as "said". Initials and particles may appear within a name but are not returned.
    """
    known_given_names = " ".join(given_names.values()).lower().split()

    def tokenise(candidate: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(
                candidate, F.lit(WORD_START_PATTERN + NAME_PATTERN), 0
            ),
            lambda word: F.lower(word),
        )

    def build_name_struct(name: Column, gender: Column) -> Column:
        return F.struct(name.alias("name"), gender.cast("string").alias("gender"))

    def parse_cued_name(candidate: Column) -> Column:
        gender = F.coalesce(
            *(
                F.when(candidate.rlike(rf"\b(?:{titles})\b"), gender)
                for gender, titles in TITLES.items()
            )
        )
        is_full_name = F.size(tokenise(candidate)) > 1
        return F.transform(
            tokenise(candidate),
            lambda word, i: build_name_struct(
                word, F.when((i == 0) & is_full_name, gender)
            ),
        )

    def parse_uncued_name(candidate: Column) -> Column:
        words = tokenise(candidate)
        n_words = F.size(words)
        last_word = F.element_at(words, -1)
        given_name_pos = F.array_position(
            F.transform(words, lambda word: word.isin(known_given_names)), True
        ).cast("int")
        ends_with_family_name = last_word.isin(
            FAMILY_NAMES.lower().split()
        ) | last_word.rlike(rf"\p{{L}}{{3}}(?:{FAMILY_NAME_SUFFIXES})$")
        start_pos = (
            F.when(
                candidate.contains(","),
                F.when(
                    last_word.isin(known_given_names)
                    & ~words[0].isin(GREETINGS.lower().split()),
                    1,
                ),
            )
            .when(given_name_pos.between(1, n_words - 1), given_name_pos)
            .when(ends_with_family_name, n_words - 1)
        )
        return F.transform(
            F.slice(words, start_pos, n_words),
            lambda word: build_name_struct(word, F.lit(None)),
        )

    parsed_names = (
        F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0)), parser
        )
        for pattern, parser in (
            (CUED_NAME_PATTERN, parse_cued_name),
            (UNCUED_NAME_PATTERN, parse_uncued_name),
        )
    )
    return F.flatten(F.array_compact(F.concat(*parsed_names)))


def stem_name(name: Column) -> Column:
    """Strip the Russian case ending from a lower-case name so that its inflected forms share a stem."""
    return F.regexp_replace(name, INFLECTION_PATTERN, "")
