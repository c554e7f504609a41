"""Names, titles, formats and alphabets used to detect and replace PII."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Barbara Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Fatima Gabriela
        Isabelle Jane Jennifer Jessica Julia Laura Linda Lucia Margaret Maria Mary Monika Olivia
        Patricia Priya Sabine Sarah Sophie Susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Matthew Michael Miguel Paul Peter Pierre Rahul Richard
        Robert Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
# Honorifics that precede a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
# Particles that may precede a surname or street name.
PARTICLES = "da de del della den der des di dos du la le los van von".split()
# Street types, keyed by their position in an address. Preserved in surrogates.
STREET_TYPES = {
    "after_name": "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split(),
    "after_number": "allée avenue boulevard chemin impasse rue".split(),
    "before_name": "Avenida Calle Paseo Plaza".split(),
    "joined_to_name": "allee gasse straße strasse".split(),
}
# Surname suffixes that indicate gender and are therefore preserved in surrogates.
SURNAME_ENDINGS = "ова ева ина ская ов ев ин ский ska ski ová ου ος ης".split()
# Country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
# Replacement alphabets, keyed by regex. Each character uses the first pattern it matches.
ALPHABETS = {
    r"\p{Nd}": "0123456789",
    r"(?iu)[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    r"(?iu)[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    r"(?iu)[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवस",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
