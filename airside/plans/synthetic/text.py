"""Generate fake names and codes. Any resemblance to real people, places or documents is coincidental."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.draws import SeededRandom

_SYLLABLES = (
    "al",
    "bor",
    "da",
    "el",
    "fi",
    "gor",
    "ka",
    "lin",
    "mar",
    "nov",
    "or",
    "pet",
    "ra",
    "sel",
    "tan",
    "vi",
)
_TOWN_SUFFIXES = ("sk", "grad", "ovo", "pol")


def random_word(rng: SeededRandom, label: str, syllables: int = 3) -> Column:
    """Generate a capitalized word from random syllables."""
    return F.initcap(
        F.concat(*(rng.choice(f"{label}/{i}", _SYLLABLES) for i in range(syllables)))
    )


def random_person_name(rng: SeededRandom) -> Column:
    """Generate a given name and a family name, separated by a space."""
    return F.concat_ws(
        " ",
        random_word(rng, "given_name", syllables=2),
        random_word(rng, "family_name"),
    )


def random_town_name(rng: SeededRandom, label: str) -> Column:
    """Generate a town name from a random word and suffix."""
    return F.concat(
        random_word(rng, label), rng.choice(f"{label}/ending", _TOWN_SUFFIXES)
    )


def random_office_code(rng: SeededRandom) -> Column:
    """Generate a code of two uppercase letters followed by six digits."""
    letters = [rng.choice(f"office_letter/{i}", ascii_uppercase) for i in range(2)]
    return F.concat(
        *letters,
        F.lpad(rng.integer("office_number", 0, 999_999).cast("string"), 6, "0"),
    )
