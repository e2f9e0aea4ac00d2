"""Column expressions: parsing typed text, labelling spend, and display formats."""

from spendguard.functions.alerts import alert_message, notification_channel, report_status
from spendguard.functions.parsing import (
    blank_to_null,
    is_blank,
    parse_amount,
    parse_budget_id,
    parse_day_first_date,
    parse_threshold,
)

__all__ = [
    "alert_message",
    "blank_to_null",
    "is_blank",
    "notification_channel",
    "parse_amount",
    "parse_budget_id",
    "parse_day_first_date",
    "parse_threshold",
    "report_status",
]
