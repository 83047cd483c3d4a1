"""Column expressions: gender recodes, line amounts, table names, UTC calendar parts."""

from retailstar.functions.amounts import line_amount
from retailstar.functions.calendar import utc_date, utc_hour, utc_hour_start, utc_month, iso_weekday
from retailstar.functions.paths import table_name_from_path
from retailstar.functions.recode import GENDER_PRESETS, recode, recode_gender

__all__ = [
    "GENDER_PRESETS",
    "iso_weekday",
    "line_amount",
    "recode",
    "recode_gender",
    "table_name_from_path",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_month",
]
