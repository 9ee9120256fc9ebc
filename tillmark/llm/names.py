"""Reference data for detecting personal names and generating synthetic ones."""

from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
GIVEN = "given"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """A writing system: its Unicode name, its letters, and common suffixes by name type."""

    name: str
    consonants: str
    vowels: str
    endings: dict[str, str]


# The first script is also the fallback for unlisted scripts.
SCRIPTS = (
    Script(
        "Latin",
        "bdfghjklmnprstvz",
        "aeiou",
        {
            FEMALE: "na lia ra tte",
            MALE: "rd n lf s",
            GIVEN: "n ry l",
            SURNAME: "son ley ner rez",
        },
    ),
    Script(
        "Cyrillic",
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "на лия ра",
            MALE: "н рий слав",
            GIVEN: "ша ня",
            SURNAME: "лов нев рин",
        },
    ),
    Script(
        "Greek",
        "βγδθκλμνπρτφ",
        "αεηιο",
        {
            FEMALE: "νία λίκη ρίνα",
            MALE: "λός ρής νάς",
            GIVEN: "λή",
            SURNAME: "λάκης ρίδης νάτος",
        },
    ),
    Script("Arabic", "بتجدرسفكلمن", "اوي", {}),
    Script("Hebrew", "בגדזכלמנסרשת", "אוי", {}),
    Script("Han", "山川林森田石江海", "明文安平", {}),
)

# Common given names, each list in Latin, Cyrillic and then Greek script.
GIVEN_NAMES = {
    FEMALE: (
        "Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima "
        "Greta Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda "
        "Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine "
        "Sarah Sofia Sophie Susan Ursula "
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия "
        "Αικατερίνη Ελένη Μαρία Σοφία"
    ).split(),
    MALE: (
        "Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego "
        "François Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Lukas Manuel "
        "Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Pedro Peter Pierre Richard "
        "Robert Stefan Steven Thomas William Wolfgang "
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей "
        "Γεώργιος Δημήτρης Ιωάννης Νίκος"
    ).split(),
}

# Honorifics, keyed by the gender (if any) they imply for the given name that follows.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Srta Госпожа г-жа Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин г-н Κύριος".split(),
    GIVEN: "Dr Mx Prof".split(),
}

# Patterns for the feminine suffix of Russian surnames and for patronymics.
FEMININE_ENDING = "(?<=ов|ев|ёв|ин)а$"
PATRONYMIC = r"\p{Lu}\p{Ll}{1,30}(?:вич|вна)"
