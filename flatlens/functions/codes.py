"""Labels for the numeric codes that the listing site uses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's codes for compass direction, furnishing and legal status. Legal code 3 is unused.
DIRECTIONS = {
    1: "Đông",
    2: "Tây",
    3: "Nam",
    4: "Bắc",
    5: "Đông Nam",
    6: "Tây Nam",
    7: "Đông Bắc",
    8: "Tây Bắc",
}
FURNISHINGS = {
    1: "Không nội thất",
    2: "Nội thất cơ bản",
    3: "Nội thất đầy đủ",
    4: "Nội thất cao cấp",
}
LEGAL_STATUSES = {
    1: "Đang cập nhật",
    2: "Sổ hồng lâu dài",
    4: "Hợp đồng mua bán",
    5: "Sổ hồng chung",
    6: "Sổ hồng riêng",
}

# Shown in reports when a label or location is unknown.
UNKNOWN = "Không rõ"


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a numeric or string code to its label, or null if unknown. Decimals are truncated."""
    labels_by_code = F.lit([labels.get(i) for i in range(max(labels) + 1)])
    return F.get(labels_by_code, code.try_cast("double").try_cast("int"))
