"""Banking domain constants. These strings are data values, matched and stored exactly as written."""

# Values of oper_type.
DEPOSIT = "Пополнение"
WITHDRAWAL = "Снятие"
PAYMENT = "Оплата"
OPERATION_TYPES = (DEPOSIT, WITHDRAWAL, PAYMENT)

# Values of oper_result.
SUCCESS = "Успешно"
DECLINE = "Отказ"
OPERATION_RESULTS = (SUCCESS, DECLINE)

# Country code that every phone number starts with.
PHONE_PREFIX = "+7"

# Fraud rules: the code used in directory names, and the label printed in the report.
EXPIRED_PASSPORT = "expired_passport"
EXPIRED_CONTRACT = "expired_contract"
CITY_HOP = "city_hop"
AMOUNT_GUESSING = "amount_guessing"
FRAUD_TYPES = {
    EXPIRED_PASSPORT: "Совершение операции при просроченном паспорте",
    EXPIRED_CONTRACT: "Совершение операции при недействующем договоре",
    CITY_HOP: "Совершение операции в разных городах в течение 1 часа",
    AMOUNT_GUESSING: "Попытка подбора сумм",
}
