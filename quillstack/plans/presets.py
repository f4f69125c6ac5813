"""Parameters of the roster and dialogue jobs.

Operators know nothing of the roster's subject; these presets bind them to the
delivered tables' column names, house names, markers and keywords.
"""

from __future__ import annotations

# The four houses a cleaned roster keeps, spelled exactly as stored.
HOUSES = ["Ashcombe", "Brackenridge", "Corvelle", "Dunmarrow"]

# Whole-value missing-value markers (case-sensitive).
MARKERS = ["Unknown", "None"]

# What the lightly cleaned roster writes in place of a marker.
PLACEHOLDER = "null"

# Raw roster columns the main cleaning keeps, in output order.
ENTITY_COLUMNS = [
    "Name", "Gender", "Wand", "Patronus", "Species", "Blood_status",
    "Loyalty", "Skills", "Birth", "House", "Eye_colour",
]

# Stored column names and the names the cleaned tables use.
RENAMES = {"Blood_status": "Bloodstatus", "Eye_colour": "Eyecolour"}

# Cleaned column names of the main recipe, in output order.
CLEAN_COLUMNS = [RENAMES.get(c, c) for c in ENTITY_COLUMNS]

# Columns of the scoring recipe (no House, no Eye colour).
SCORING_ENTITY_COLUMNS = [c for c in ENTITY_COLUMNS if c not in ("House", "Eye_colour")]
SCORING_CLEAN_COLUMNS = [RENAMES.get(c, c) for c in SCORING_ENTITY_COLUMNS]

# Manual correction: key column, corrected column, and key value -> new value.
GENDER_FIX_KEY = "Name"
GENDER_FIX_COLUMN = "Gender"
GENDER_FIXES = {"Quillon Abernathe Yarrowby": "Male"}

# Columns (cleaned names) whose marker values become NULL in the main recipe.
MARKER_COLUMNS = ["Wand", "Patronus", "Bloodstatus", "Loyalty", "Skills", "Eyecolour"]
SCORING_MARKER_COLUMNS = ["Wand", "Patronus", "Bloodstatus", "Loyalty", "Skills"]

# Ordered literal rewrites of date qualifiers.
DATE_REWRITES = [("Late", "28"), ("or earlier", ""), ("prior to", "")]

# Substrings that make a date too vague to use: en dash, before/after/circa words.
VAGUE_DATE_MARKERS = ["–", "Pre", "pre", "c.", "Post", "century", "In or before"]

# Payload members sent to the house-scoring model, in order.
PAYLOAD_FIELDS = ["Gender", "Wand", "Patronus", "Species", "Bloodstatus", "Loyalty", "Skills", "Birth"]

# Counter name -> lower-case keyword counted in dialogue lines.
HOUSE_KEYWORDS = {
    "cnt_A": "ashcombe",
    "cnt_B": "brackenridge",
    "cnt_C": "corvelle",
    "cnt_D": "dunmarrow",
}
COUNTERS = list(HOUSE_KEYWORDS)

# Affiliations in a Loyalty value are separated by '|' with optional spaces.
LOYALTY_SEPARATOR = r"\|"
