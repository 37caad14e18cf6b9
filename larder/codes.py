"""Code lists used to decode statistical dimension codes into labels.

They are the publisher's state, industry and CPI index codes as the
pipeline decodes them. Callers may pass their own mapping to any decoder.
"""

# State and territory codes (REGION) and their names.
STATES = {
    "1": "New South Wales",
    "2": "Victoria",
    "3": "Queensland",
    "4": "South Australia",
    "5": "Western Australia",
    "6": "Tasmania",
    "7": "Northern Territory",
    "8": "Australian Capital Territory",
}

# Headline retail industry codes (INDUSTRY) and their names.
INDUSTRIES = {
    "20": "Food retailing",
    "41": "Clothing, footwear and personal accessory retailing",
    "42": "Department stores",
    "43": "Household goods retailing",
    "44": "Other retailing",
    "45": "Cafes, restaurants and takeaway food services",
}

# CPI index codes (INDEX) and their names.
CPI_INDEXES = {
    "10001": "All groups CPI",
    "20001": "Food and non-alcoholic beverages",
}

# State abbreviations in reporting order, with the full name matched in text.
STATE_ABBREVIATIONS = [
    ("NSW", "New South Wales"),
    ("VIC", "Victoria"),
    ("QLD", "Queensland"),
    ("SA", "South Australia"),
    ("WA", "Western Australia"),
    ("TAS", "Tasmania"),
    ("NT", "Northern Territory"),
    ("ACT", "Australian Capital Territory"),
]

STATE_NAMES = list(STATES.values())
