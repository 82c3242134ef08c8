"""Constants for mailbox provider codes, ordering system codes and event outcomes."""

# Event types of the mailbox feed. Notices need no action beyond being flagged as processed.
INBOX_MESSAGE = "NewInboxMessage"
OUTBOX_MESSAGE = "NewOutboxMessage"
TIMES_REPORT = "ProcessingTimesReport"
DELIVERED = "MessageDelivered"
RECOGNIZED = "RecognizeMessage"
READ_BY_PARTNER = "MessageReadByPartner"
UNDELIVERED = "MessageUndelivered"
NOTICE_TYPES = (
    OUTBOX_MESSAGE,
    TIMES_REPORT,
    DELIVERED,
    RECOGNIZED,
    READ_BY_PARTNER,
    UNDELIVERED,
)

# The provider's name for the supported XML format; passed to jobs as ``message_format``.
MESSAGE_FORMAT = "NativeXml"

# Incoming document types: order response, despatch advice, status report.
DOCUMENT_TYPES = ("ORDRSP", "DESADV", "STSMSG")

# Registry document types, order statuses, line states and the error number of the ordering system.
ORDER_DOC_TYPE = "tp_StoreRequests"
RECEIPT_DOC_TYPE = "tp_Receipts"
ORDER_NOT_READY = 10
ORDER_CONFIRMED = 11
LINE_OPEN = 0
LINE_REJECTED = 2
ERROR_NUMBER = 50001

# Outcomes, grouped by their downstream effect.
CONFIRMING_OUTCOMES = ("ACCEPTED", "DESPATCHED")
ACKNOWLEDGED_OUTCOMES = (*CONFIRMING_OUTCOMES, "REJECTED")
APPLIED_OUTCOMES = (*ACKNOWLEDGED_OUTCOMES, "CHANGED")
PROCESSED_OUTCOMES = (*APPLIED_OUTCOMES, "ACK_ONLY", "STATUS_APPLIED", "STATUS_IGNORED")
