"""Synthetic training examples for teams that do not yet have their own labelled PII data.

All names, places and numbers are generated from random syllables and digits. The sentences are in
English, German, French and Spanish. Hard negatives with similar formats, such as titles, release
dates and order numbers, teach the model not to rely on format alone.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.span_model import Span

ENTITY_TYPES = (
    "name",
    "address",
    "birth_date",
    "local_phone",
    "id_number",
    "bank_account",
)


def _parse_list(text: str) -> list[str]:
    return [
        item.strip().replace("\\n", "\n")
        for item in re.split(r"[|\n]", text)
        if item.strip()
    ]


# Templates containing PII. Placeholders named in ENTITY_TYPES become labelled spans.
_PII_TEMPLATES = _parse_list(r"""
    My name is {name} | Her name is {name} | His name is {name} | Name: {name} | Full name: {name}
    Dear {name}, | Hi {name}, | {title} {name} | {title} {name} said | I spoke with {title} {name}
    Regards,\n{name} | Sincerely, {name} | signed by {name} | written by {name} | Patient: {name}
    Please contact {name} on {local_phone} | Contact: {name} | the patient {name} | Author: {name}
    Ich heiße {name} | Mein Name ist {name} | Je m'appelle {name} | Nom : {name} | Me llamo {name}
    Mi nombre es {name} | Nombre: {name} | {name} was born on {birth_date}
    {name} lives at {address} | Ship to: {name}, {address} | {title} {name}\n{address}
    I live at {address} | Address: {address} | My address is {address} | send it to {address}
    moved to {address} | {address} | Ich wohne in der {address} | Adresse: {address}
    J'habite au {address} | Vivo en {address} | Dirección: {address}
    born on {birth_date} | born {birth_date} | Date of birth: {birth_date} | DOB: {birth_date}
    DOB {birth_date} | my birthday is {birth_date} | her date of birth is {birth_date}
    geboren am {birth_date} | Geburtsdatum: {birth_date} | né le {birth_date} | née le {birth_date}
    nacido el {birth_date} | nacida el {birth_date} | Fecha de nacimiento: {birth_date}
    Date de naissance : {birth_date} | call me at {local_phone} | call {local_phone}
    Phone: {local_phone} | Tel. {local_phone} | Tel: {local_phone} | Mobile: {local_phone}
    my phone number is {local_phone} | reach me on {local_phone} | Telefon: {local_phone}
    Téléphone : {local_phone} | Teléfono: {local_phone} | SSN: {id_number} | SSN {id_number}
    my social security number is {id_number} | passport number {id_number} | Passport: {id_number}
    passport no. {id_number} | driver's license {id_number} | national ID {id_number}
    Ausweisnummer: {id_number} | passeport {id_number} | DNI {id_number} | IBAN: {bank_account}
    IBAN {bank_account} | transfer it to {bank_account} | my account is {bank_account}
    Konto {bank_account} | compte {bank_account} | cuenta {bank_account} | {bank_account}
""")
# Hard negatives: templates that resemble PII but contain none.
_NON_PII_TEMPLATES = _parse_list(r"""
    released on {date} | updated {date} | Date: {date} | the meeting is on {date} | due on {date}
    {date} | am {date} | le {date} | el {date} | founded in {year} | Copyright {year} {heading}
    order number {code} | Order: {code} | invoice {code} | ISBN {code} | tracking number {code}
    serial no. {code} | the part number is {code} | error {code} | {code} | {number} | {number}
    version {version} | Version {version} | page {number} of {number} | {number} {heading}
    it costs {number} | Chapter {number}: {heading} | the {heading} | in {heading} | {heading}
    under the {heading}, version {version} | published by the {heading} | {heading}\n{heading}
    the file name is {word} | its name is {word} | the address of the {word} | call the {word}
    Dear all, | Dear customer, | Hi there, | Hi everyone | born in {year} | contact us | {token}
    Subject: {heading} | Title: {heading} | {word} = "{token}" | {word}={token} | {listing}
    {stutter} | {stutter} | {stutter} | {stutter} | {stutter} | le {date} | el {date} | to {date}
    {shouting} | {shouting} | {shouting} | {shouting}
""")
_TITLES = "Mr. Mrs. Ms. Dr. Prof. Mr Mrs Ms Dr Herr Frau Monsieur Madame Mme Sr. Sra. Señor".split()
_MONTHS = """
    January February March April May June July August September October November December
    Jan Feb Oct Dec Januar März Juni Oktober janvier mars juillet décembre enero marzo julio
""".split()
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Way Place Terrace".split()
)
_STREET_PREFIXES = "rue avenue boulevard Calle Avenida Plaza".split()
_COMMON_WORDS = """
    the a of and to in is was it that for on with as at by this from or be are not we you they
    der die das und ist ein eine von zu mit im den für nicht sich als le la les de des du et un
    est en au que pour avec sur el los las y es una por con para del se
""".split()
_HEADING_WORDS = """
    General Public License Open Source Software Foundation National Annual Report New United City
    University Terms Service Privacy Policy Data System World Market North Project User Guide
""".split()
_DATE_FORMATS = _parse_list("""
    {day} {named} {year} | {named} {day}, {year} | {day}. {named} {year} | {month}/{day}/{year}
    {day} de {named} de {year} | {year}-{month:02}-{day:02} | {day:02}/{month:02}/{year}
    {day:02}.{month:02}.{year}
""")

# Format masks: 9 is a digit and A is an uppercase letter.
_PHONE_FORMATS = _parse_list("""
    (999) 999-9999 | 999-999-9999 | 999.999.9999 | 999-9999 | 099 9999 9999 | 09999 999999
    099 99999999 | 09 99 99 99 99 | 999 999 999 | 999 999 9999 | 0999/9999999 | 99999 99999
""")
_ID_FORMATS = (
    "999-99-9999 999-99-9999 A99999999 AA9999999 A9999999 999999999 99999999A".split()
)
_ACCOUNT_FORMATS = _parse_list("""
    AA99 9999 9999 9999 9999 99 | AA99 AAAA 9999 9999 9999 99 | AA99 9999 9999 9999 9999 9999
    AA99 9999 9999 9999 9999 9999 999 | AA99999999999999999999 | AA99AAAA9999999999
""")
_CODE_FORMATS = _parse_list("""
    999-9-99-999999-9 | 9999999999999999 | 9999 9999 9999 9999 | AAA-9999-999 | 999999999
    999-9999999-9999999 | 9A999AA99999999999 | 999.999.9.999 | 99:99:99 | 9999-9999 | A99999999
""")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``(text, spans)`` rows for ``pii.train``. About half contain PII."""
    generator = _ExampleGenerator(seed)
    rows = [generator.example() for _ in range(count)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    return spark.createDataFrame(rows, schema)


class _ExampleGenerator(random.Random):
    """Random example generator with one method per template placeholder."""

    def example(self) -> tuple[str, list[Span]]:
        text = self._prose() + self.choice([" ", ". ", ".\n", ", "])
        spans = []
        text = self.choice([text, text, ""])
        template = self.choice(self.choice([_PII_TEMPLATES, _NON_PII_TEMPLATES]))
        for literal, field, *_ in string.Formatter().parse(template):
            text += literal
            value = getattr(self, field)() if field else ""
            if field in ENTITY_TYPES:
                spans.append(Span(field, len(text), len(text) + len(value)))
            text += value
        filler = self._prose()
        suffixes = [
            "",
            ".",
            f" {filler.lower()}",
            f", {filler.lower()}",
            f". {filler}",
            f"\n{filler}",
        ]
        return text + self.choice(suffixes), spans

    def word(self) -> str:
        onsets = "b c d f g h k l m n p r s t v w z ch st th br".split()
        vowels = "aaeeiioouéü"
        syllables = [
            self.choice(onsets) + self.choice(vowels) for _ in range(self.randint(1, 4))
        ]
        return "".join(syllables) + self.choice(["", "", "n", "r", "s", "l"])

    def title(self) -> str:
        return self.choice(_TITLES)

    def name(self) -> str:
        first, middle, last = (self._proper() for _ in range(3))
        variants = [
            f"{first} {middle} {last}",
            f"{first} {middle[0]}. {last}",
            f"{first} O'{last}",
        ]
        common_forms = [f"{first} {last}"] * 6 + [last] * 2
        return self.choice([*common_forms, *variants, f"{first} {middle}-{last}"])

    def address(self) -> str:
        number = self.randint(1, self.choice([99, 9999]))
        street = self._proper()
        town = self._proper()
        article = self.choice(["", "de la ", "des "])
        english_address = f"{number} {street} {self.choice(_STREET_SUFFIXES)}"
        street_prefix = self.choice(_STREET_PREFIXES)
        postal_code = self._filled("99999")
        return self.choice(
            [
                english_address,
                f"{english_address}, {town}",
                f"{english_address}, {town}, {self._filled('AA')} {postal_code}",
                f"{english_address}, Apt {self.randint(1, 40)}, {town}, {self._filled('AA')} {postal_code}",
                f"{english_address}, {town} {self._filled('AA9 9AA')}",
                f"{street}straße {number % 99 + 1}, {postal_code} {town}",
                f"{number} {street_prefix.lower()} {article}{street}, {postal_code} {town}",
                f"{street_prefix.title()} {street} {number}, {postal_code} {town}",
            ]
        )

    def date(self) -> str:
        day = self.randint(1, 28)
        month = self.randint(1, 12)
        month_name = self.choice(_MONTHS)
        return self.choice(_DATE_FORMATS).format(
            day=day, month=month, named=month_name, year=self.year()
        )

    birth_date = date

    def local_phone(self) -> str:
        return self._filled(self.choice(_PHONE_FORMATS))

    def id_number(self) -> str:
        return self._filled(self.choice(_ID_FORMATS))

    def bank_account(self) -> str:
        return self._filled(self.choice(_ACCOUNT_FORMATS))

    def code(self) -> str:
        return self._filled(self.choice(_CODE_FORMATS))

    def year(self) -> str:
        return str(self.randint(1930, 2030))

    def number(self) -> str:
        return self._filled("9" * self.randint(1, self.choice([4, 20])))

    def version(self) -> str:
        return self._filled(self.choice(["9", "9.9", "9.99.9"]))

    def token(self) -> str:
        alphabet = self.choice(
            ["0123456789abcdef", string.ascii_uppercase + string.digits]
        )
        return "".join(self.choices(alphabet, k=self.randint(12, 32)))

    def heading(self) -> str:
        words = self.choice([_HEADING_WORDS, [self._proper() for _ in range(4)]])
        return " ".join(self.sample(words, self.randint(1, 4)))

    def stutter(self) -> str:
        word = self.choice([self.word(), self.choice(_COMMON_WORDS), self.title()])
        repeated = [self.choice([word.title(), word.lower()])] * self.randint(3, 9)
        return self.choice([" ", " ", ", ", ". "]).join(repeated)

    def shouting(self) -> str:
        noise = self.choice("!!!?*#$%&") * self.randint(0, 3)
        return f"{noise} ".join(self._prose().upper().split()) + noise

    def listing(self) -> str:
        return ", ".join(self._proper() for _ in range(self.randint(2, 6)))

    def _proper(self) -> str:
        return (self.word() + self.choice("aeinors")).title()

    def _filled(self, format_mask: str) -> str:
        alphabets = {"9": string.digits, "A": string.ascii_uppercase}
        return "".join(
            self.choice(alphabets.get(character, character))
            for character in format_mask
        )

    def _prose(self) -> str:
        """Generate short filler text from common words and simulated out-of-vocabulary words."""
        words = (
            self.choice([self.word(), self.choice(_COMMON_WORDS)]) for _ in range(5)
        )
        return " ".join(list(words)[: self.randint(1, 5)]).capitalize()
