"""Lowercase word lists for PII detection."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    alice ana andrea anna anne antonio barbara carlos carmen catherine charles christian claire
    daniel david elena elizabeth emily emma francisco françois george hans isabel james javier jean
    jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda louis lucía
    luis manuel maria maría marie mark martin mary matthew michael michel miguel monika nathalie
    nicolas patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan
    susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown davis díaz dubois dupont durand fernández fischer garcia garcía
    gómez gonzález hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lópez martin
    martínez meyer miller moore moreau müller pérez petit rodríguez ruiz sánchez schmidt schneider
    schulz smith taylor thompson wagner weber white williams wilson
""".split()

# Words indicating that a capitalised word pair names a thing or place rather than a person.
NON_PERSON_WORDS = """
    airport avenue bank church city college company corporation county foundation group hospital
    hotel inc institute island lake license ltd museum park prize public river road school square
    station street university
""".split()

STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd street st way".split()
)

TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()

# Context keywords for each PII type.
PII_CONTEXT_WORDS = {
    "address": "address adresse dirección domicile lives living residence wohnt".split(),
    "birth_date": "birth birthday born dob geboren nacida nacido nacimiento naissance".split(),
    "card": "amex card carte kreditkarte mastercard tarjeta visa".split(),
    "email": "contact correo courriel e-mail email mail write".split(),
    "iban": "account compte cuenta iban konto".split(),
    "ip": "address client host ip login".split(),
    "person": "dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "ssn": "security ssn".split(),
}

# Context keywords indicating that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build invoice isbn order part ref release serial sku tracking version".split()
)
