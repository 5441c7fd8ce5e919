"""Sentences with named entities annotated as [name|label]. Places and organisations are real; people and events are fictional."""

import re

SENTENCES = """
[General Motors|ORG] signed a contract with [Goldman Sachs|ORG] on [Monday|DATE].
The outbreak began in [Hong Kong|GPE] and reached [Buenos Aires|GPE] a month later.
[Pfizer|ORG] donated the vaccines, and [UNICEF|ORG] delivered them to [Nairobi|GPE].
Dr [Amara Okafor|PERSON] of [Johns Hopkins|ORG] led the trial in [Sierra Leone|GPE].
"The figures are improving," said [Peter Lindqvist|PERSON], a spokesperson for [UNAIDS|ORG].
Floods closed the road between [Addis Ababa|GPE] and [Dire Dawa|GPE] in [March|DATE].
[Novo Nordisk|ORG] cut its prices by a third in [2023|DATE].
A clinic near [Kuala Lumpur|GPE] treated 400 children.
The ministry bought the analysers from [Siemens|ORG] last year.
Ms [Helen Marsh|PERSON] moved to [New Delhi|GPE] in [June 2021|DATE].
In [Costa Rica|GPE], most births take place in hospital.
[Standard Chartered|ORG] hired [Tomas Varga|PERSON] as its auditor.
The samples were flown from [Sri Lanka|GPE] to [Geneva|GPE].
[Merck|ORG] opened a laboratory in [San Diego|GPE].
Nurse [Grace Moyo|PERSON] thanked the volunteers.
The study was funded by [USAID|ORG] and [Wellcome|ORG].
[Burkina Faso|GPE] recorded 900 cases of dengue.
[Ivan Petrenko|PERSON] resigned from [Morgan Stanley|ORG] on [4 May|DATE].
Auditors questioned [Rio Tinto|ORG] about the water supply.
Patients in [Cape Town|GPE] wait longer than those in [Durban|GPE].
[Lucia Ferraro|PERSON] met [Samuel Boateng|PERSON] in [Abu Dhabi|GPE].
The kits were ordered by [Oxfam|ORG] in [September|DATE].
[British Airways|ORG] owes wages to 300 workers.
The virus spread across [Saudi Arabia|GPE] within weeks.
According to [Omar Haddad|PERSON], the wards are full.
[NASA|ORG] published the satellite maps on [Friday|DATE].
They drove to the town of [Santa Rosa|GPE].
A report by [Ernst Young|ORG] lists 12 missing invoices.
Professor [Mei Tanaka|PERSON] works for [Roche|ORG] in [Basel|GPE].
Children with Kaposi Sarcoma were tested for HIV in [Malawi|GPE].
""".strip().splitlines()

_ANNOTATION_PATTERN = re.compile(r"\[([^|]+)\|(\w+)\]")


def text_and_marks(sentence: str) -> tuple[str, list[tuple]]:
    spans = []
    while match := _ANNOTATION_PATTERN.search(sentence):
        spans.append((match.start() + 1, len(match[1]), match[2]))
        sentence = sentence.replace(match[0], match[1], 1)
    return sentence, spans
