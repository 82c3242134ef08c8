"""Russian messages shown to buyers and suppliers. Other systems match on the exact text, including typos."""

# Notes on order lines: changed (with quantity and price fragments), rejected, accepted by the supplier.
LINE_CHANGED = "Изменено поставщиком: "
QUANTITY_CHANGE = " Кол-во [{old}->{new}]"
PRICE_CHANGE = " Цена [{old}->{new}]"
LINE_REJECTED = "Отвергнута поставщиком"
LINE_ACCEPTED = "Принята поставщиком"

# Statuses of a sent document.
ORDER_CHANGED = "Пришли изменения от поставщика"
ORDER_RETIRED = "Пришли изменения от поставщика. СОздана новая заявка"
SUCCESSOR_ORDER_CREATED = "Создана на основе заявки N {name}"
ORDER_REJECTED = "Отвергнута"
ORDER_ACCEPTED = "Принята"
RECEIPT_CREATED = "Создана приходная накладная N{number} дата {date}"
MESSAGE_SENT = "Отправка исходящего сообщения"

# Audit log message for an order response.
RESPONSE_RECEIVED = "Получено подтверждение заказа"

# Date formats of the receipt status and of a retired order's name suffix.
RECEIPT_DATE_FORMAT = "dd.MM.yyyy"
REVISION_STAMP_FORMAT = "%Y%m%d%H%M%S"

# Acknowledgements to suppliers: delivered; failed, because changes are not supported.
ACK_DELIVERED = "Сообщение доставлено"
ACK_FAILED = "При обработке сообщения произошла ошибка"
ACK_CHANGES_UNSUPPORTED = "Изменение заказов не поддерживается учетной системой"

# Error log messages, named after their outcomes, and the placeholder for a missing value.
UNKNOWN_EVENT_TYPE = 'Неизвестный тип сообщения "{value}"'
UNSUPPORTED_FORMAT = 'Формат сообщения "{value}" не поддерживается'
UNKNOWN_DOC_TYPE = 'Неизвестный тип документа "{value}"'
UNKNOWN_RESPONSE_STATUS = 'Неизвестное событие "{value}"'
ORDER_NOT_FOUND = "{type} Не найден документ N{number} от {date}"
LINE_NOT_FOUND = "Не найдена позиция заявки c GTIN [{gtin}]. Пока ошибка, возможно нужно делать создание новой позиции?"
MISSING_VALUE = "<null>"
