"""Medical vocabulary used to standardize condition names. All entries are lowercase."""

# Phrases that describe the patient population or disease course rather than the disease itself.
QUALIFIERS = (
    "adult",
    "advanced",
    "childhood",
    "high risk",
    "locally advanced",
    "low risk",
    "metastatic",
    "newly diagnosed",
    "pediatric",
    "recurrent",
    "refractory",
    "relapsed",
    "unresectable",
    "untreated",
)
# Maps each canonical term to the synonyms and inflections it replaces.
SYNONYMS = {
    "breast": "mammary",
    "cancer": "cancers malignancies malignancy neoplasm neoplasms tumor tumors tumour tumours",
    "cell": "cells",
    "kidney": "renal",
    "leukemia": "leukaemia leukemias",
    "liver": "hepatic",
    "lung": "pulmonary",
    "lymphoma": "lymphomas",
    "melanoma": "melanomas",
    "ovarian": "ovary",
    "pancreatic": "pancreas",
    "prostate": "prostatic",
    "rectal": "rectum",
    "stomach": "gastric",
}
# Maps each canonical term to its French, Spanish, German, Russian and Chinese translations.
TRANSLATIONS = {
    "acute": "aigu aiguë aguda akute",
    "breast": "sein mama",
    "cancer": "cáncer krebs рак",
    "cell": "cellule cellules células",
    "chronic": "chronique crónica chronische",
    "leukemia": "leucémie leucemia leukämie лейкоз 白血病",
    "lung": "poumon pulmón",
    "lymphoma": "lymphome linfoma lymphom лимфома 淋巴瘤",
    "melanoma": "mélanome melanom меланома 黑色素瘤",
    "myeloma": "myélome mieloma myelom миелома 骨髓瘤",
}
# Connecting words that carry no meaning in a condition name.
STOP_WORDS = ("of", "the", "or", "à", "de", "du", "des", "la")
