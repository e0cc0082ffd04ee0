"""Text patterns for labelled-field extraction and personal-data scanning.

Patterns are Java regular expressions.  ``(?U)`` makes ``\\s`` match Unicode
white space.
"""

from __future__ import annotations

# Labelled fields of a vet record.
VISIT_DATE = r"(?U)Visit(?: date)?:\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
DIAGNOSIS = r"(?U)Diagnosis:\s*([^.\n]+)"
PATIENT = r"Patient:[ \t]*([^.,(\r\n]+)"
# Groups: 2 drug name, 3 dose with unit, 6 route code, 8 frequency code, 10 days.
MEDICATION = (r"(?U)(Treatment|Medication):\s*([A-Za-z-]+) ([0-9.]+ ?(mg|mcg|ml|g))"
              r"( (PO|TOP|SC|IM|IV))?( (SID|BID|TID|QID))?( x ([0-9]+) days?)?")
MED_NAME_GROUP, MED_DOSE_GROUP, MED_ROUTE_GROUP, MED_FREQ_GROUP, MED_DAYS_GROUP = 2, 3, 6, 8, 10

# Leading severity words removed from a diagnosis to form an event title.
SEVERITY_PREFIX = r"(?i)^(mild|moderate|severe) "

# Route and frequency codes of a prescription line.
ROUTE_CODES = {"PO": "oral", "TOP": "topical", "SC": "injection", "IM": "injection",
               "IV": "injection"}
FREQUENCY_CODES = {"SID": "once daily", "BID": "twice daily", "TID": "three times daily",
                   "QID": "four times daily"}

# Personal-data types: (info type, pattern, capture group, likelihood).
# Names, birth dates and record numbers need a cue word before the value.
PII_RULES = (
    ("DATE_OF_BIRTH", r"(?U)(?i)(?:DOB|date of birth):\s*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1, "LIKELY"),
    ("EMAIL_ADDRESS", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", 0, "VERY_LIKELY"),
    ("MEDICAL_RECORD_NUMBER", r"(?U)MRN:\s*([A-Z0-9-]+)", 1, "LIKELY"),
    ("PERSON_NAME", r"(?U)(?:Owner:|Dr\.)\s*([A-Z][a-z]+(?: [A-Z][a-z]+)?)", 1, "LIKELY"),
    ("PHONE_NUMBER", r"(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}", 0, "VERY_LIKELY"),
)
PII_TYPES = tuple(r[0] for r in PII_RULES)
