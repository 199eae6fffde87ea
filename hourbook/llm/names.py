"""Word lists for detecting person names and generating surrogate names."""

# Common given names, by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Francesca Gabriela Hannah Helen Isabel Jane Jennifer Jessica Julia "
        "Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia "
        "Patricia Sabine Sarah Sofía Sophie Susan Ursula Valentina"
    ),
    ("latin", "male"): (
        "Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego "
        "Edward François George Giovanni Hans Henry Jacques James Javier John Jorge José Joseph "
        "Juan Klaus Louis Luis Matthew Michael Miguel Nicolas Oliver Paul Pedro Peter Pierre "
        "Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    ("cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta"

# Surname suffixes that indicate gender. Surrogate surnames preserve them.
GENDERED_ENDINGS = "ев ева ин ина ов ова ская ский ας ης ος ου ova ová ska ski"

# Vowels and consonants used to generate surrogate words, by script.
LETTERS = {
    "latin": ("aeiou", "bcdfghjklmnprstvwz"),
    "cyrillic": ("аеиоу", "бвгдзклмнпрстфхш"),
    "greek": ("αεηιο", "βγδζθκλμνπρτφχ"),
}
