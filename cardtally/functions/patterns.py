"""Java regular expressions for the noise that UK card statements append to merchant names."""

# Phone numbers have an optional trunk prefix (0), then ten digits in one of these groupings.
PHONE_DIGIT_GROUPS = ((2, 4, 4), (3, 3, 4), (4, 3, 3))

# Postcode areas whose district is one or two digits.
POSTCODE_AREAS = """
    AB AL B BA BB BD BH BL BN BR BS BT CA CB CF CH CM CO CR CT CV CW DA DD DE DG DH DL DN DT DY
    E EH EN EX FK FY G GL GU GY HA HD HG HP HR HS HU HX IG IM IP IV JE KA KT KW KY
    L LA LD LE LL LN LS LU M ME MK ML N NE NG NN NP NR NW OL OX PA PE PH PL PO PR RG RH RM
    S SA SE SG SK SL SM SN SO SP SR SS ST SW SY TA TD TF TN TQ TR TS TW UB WA WD WF WN WR WS WV YO ZE
""".split()

# Central London outward codes, which the rule for other areas does not cover.
LONDON_DISTRICTS = (
    "E[0-9]W",
    "EC[0-9][AMNPRVY0]",
    "N[0-9]P",
    "NW[0-9]W",
    "SE[0-9]P",
    "SW[0-9][AEHPVWXY]",
    "W1[0-4ABCDFGHJKSTUW]",
    "W[2-9]",
    "WC[12][ABEHNRVX]",
)

# The letters that may end a postcode: all but C, I, K, M, O and V.
POSTCODE_UNIT_LETTERS = "ABDEFGHJLNPQRSTUWXYZ"

# Country codes to strip from the end of a description.
COUNTRY_CODES = ("GBR", "IRL", "JPN")

_PHONE_FORMATS = [
    "[- ]?".join(f"[0-9]{{{size}}}" for size in groups) for groups in PHONE_DIGIT_GROUPS
]
_OUTWARD_CODES = [f"(?:{'|'.join(POSTCODE_AREAS)})[0-9]{{1,2}}", *LONDON_DISTRICTS]

PHONE_PATTERN = "|".join(f"0?{phone_format}" for phone_format in _PHONE_FORMATS)
POSTCODE_PATTERN = (
    f"(?:{'|'.join(_OUTWARD_CODES)}) ?[0-9][{POSTCODE_UNIT_LETTERS}]{{2}}"
)
COUNTRY_PATTERN = f" (?:{'|'.join(COUNTRY_CODES)}) *$"
