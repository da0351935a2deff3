"""Declared column types of the eight raw credit tables.

Columns not listed here pass through with the type the file carries. Keys are ``bigint`` and
never NULL; every other column may be NULL.
"""

from __future__ import annotations

_STRING, _DOUBLE, _LONG, _INT = "string", "double", "bigint", "int"

_DOCUMENT_FLAGS = {f"FLAG_DOCUMENT_{i}": _INT for i in range(2, 22)}

APPLICATION = {
    "SK_ID_CURR": _LONG,
    "TARGET": _INT,
    "NAME_CONTRACT_TYPE": _STRING,
    "CODE_GENDER": _STRING,
    "FLAG_OWN_CAR": _STRING,
    "FLAG_OWN_REALTY": _STRING,
    "CNT_CHILDREN": _DOUBLE,
    "AMT_INCOME_TOTAL": _DOUBLE,
    "AMT_CREDIT": _DOUBLE,
    "AMT_ANNUITY": _DOUBLE,
    "AMT_GOODS_PRICE": _DOUBLE,
    "NAME_TYPE_SUITE": _STRING,
    "NAME_INCOME_TYPE": _STRING,
    "NAME_EDUCATION_TYPE": _STRING,
    "NAME_FAMILY_STATUS": _STRING,
    "NAME_HOUSING_TYPE": _STRING,
    "REGION_POPULATION_RELATIVE": _DOUBLE,
    "DAYS_BIRTH": _DOUBLE,
    "DAYS_EMPLOYED": _DOUBLE,
    "DAYS_REGISTRATION": _DOUBLE,
    "DAYS_ID_PUBLISH": _DOUBLE,
    "OWN_CAR_AGE": _DOUBLE,
    "FLAG_MOBIL": _INT,
    "FLAG_EMP_PHONE": _INT,
    "FLAG_WORK_PHONE": _INT,
    "FLAG_CONT_MOBILE": _INT,
    "FLAG_PHONE": _INT,
    "FLAG_EMAIL": _INT,
    "OCCUPATION_TYPE": _STRING,
    "CNT_FAM_MEMBERS": _DOUBLE,
    "REGION_RATING_CLIENT": _INT,
    "WEEKDAY_APPR_PROCESS_START": _STRING,
    "HOUR_APPR_PROCESS_START": _INT,
    "REG_CITY_NOT_WORK_CITY": _INT,
    "ORGANIZATION_TYPE": _STRING,
    "EXT_SOURCE_1": _DOUBLE,
    "EXT_SOURCE_2": _DOUBLE,
    "EXT_SOURCE_3": _DOUBLE,
    "DAYS_LAST_PHONE_CHANGE": _DOUBLE,
    **_DOCUMENT_FLAGS,
    "AMT_REQ_CREDIT_BUREAU_YEAR": _DOUBLE,
}

BUREAU = {
    "SK_ID_BUREAU": _LONG,
    "SK_ID_CURR": _LONG,
    "CREDIT_ACTIVE": _STRING,
    "CREDIT_CURRENCY": _STRING,
    "DAYS_CREDIT": _DOUBLE,
    "CREDIT_DAY_OVERDUE": _DOUBLE,
    "DAYS_CREDIT_ENDDATE": _DOUBLE,
    "DAYS_ENDDATE_FACT": _DOUBLE,
    "AMT_CREDIT_MAX_OVERDUE": _DOUBLE,
    "CNT_CREDIT_PROLONG": _DOUBLE,
    "AMT_CREDIT_SUM": _DOUBLE,
    "AMT_CREDIT_SUM_DEBT": _DOUBLE,
    "AMT_CREDIT_SUM_LIMIT": _DOUBLE,
    "AMT_CREDIT_SUM_OVERDUE": _DOUBLE,
    "CREDIT_TYPE": _STRING,
    "DAYS_CREDIT_UPDATE": _DOUBLE,
    "AMT_ANNUITY": _DOUBLE,
}

BUREAU_BALANCE = {
    "SK_ID_BUREAU": _LONG,
    "MONTHS_BALANCE": _LONG,
    "STATUS": _STRING,
}

PREVIOUS_APPLICATION = {
    "SK_ID_PREV": _LONG,
    "SK_ID_CURR": _LONG,
    "NAME_CONTRACT_TYPE": _STRING,
    "AMT_ANNUITY": _DOUBLE,
    "AMT_APPLICATION": _DOUBLE,
    "AMT_CREDIT": _DOUBLE,
    "AMT_DOWN_PAYMENT": _DOUBLE,
    "AMT_GOODS_PRICE": _DOUBLE,
    "WEEKDAY_APPR_PROCESS_START": _STRING,
    "HOUR_APPR_PROCESS_START": _DOUBLE,
    "RATE_DOWN_PAYMENT": _DOUBLE,
    "NAME_CASH_LOAN_PURPOSE": _STRING,
    "NAME_CONTRACT_STATUS": _STRING,
    "DAYS_DECISION": _DOUBLE,
    "NAME_PAYMENT_TYPE": _STRING,
    "CODE_REJECT_REASON": _STRING,
    "NAME_CLIENT_TYPE": _STRING,
    "NAME_PRODUCT_TYPE": _STRING,
    "CHANNEL_TYPE": _STRING,
    "CNT_PAYMENT": _DOUBLE,
    "NAME_YIELD_GROUP": _STRING,
    "DAYS_FIRST_DRAWING": _DOUBLE,
    "DAYS_FIRST_DUE": _DOUBLE,
    "DAYS_LAST_DUE_1ST_VERSION": _DOUBLE,
    "DAYS_LAST_DUE": _DOUBLE,
    "DAYS_TERMINATION": _DOUBLE,
    "NFLAG_INSURED_ON_APPROVAL": _DOUBLE,
}

POS_CASH_BALANCE = {
    "SK_ID_PREV": _LONG,
    "SK_ID_CURR": _LONG,
    "MONTHS_BALANCE": _LONG,
    "CNT_INSTALMENT": _DOUBLE,
    "CNT_INSTALMENT_FUTURE": _DOUBLE,
    "NAME_CONTRACT_STATUS": _STRING,
    "SK_DPD": _LONG,
    "SK_DPD_DEF": _LONG,
}

INSTALLMENTS_PAYMENTS = {
    "SK_ID_PREV": _LONG,
    "SK_ID_CURR": _LONG,
    "NUM_INSTALMENT_VERSION": _DOUBLE,
    "NUM_INSTALMENT_NUMBER": _LONG,
    "DAYS_INSTALMENT": _DOUBLE,
    "DAYS_ENTRY_PAYMENT": _DOUBLE,
    "AMT_INSTALMENT": _DOUBLE,
    "AMT_PAYMENT": _DOUBLE,
}

CREDIT_CARD_BALANCE = {
    "SK_ID_PREV": _LONG,
    "SK_ID_CURR": _LONG,
    "MONTHS_BALANCE": _LONG,
    "AMT_BALANCE": _DOUBLE,
    "AMT_CREDIT_LIMIT_ACTUAL": _DOUBLE,
    "AMT_DRAWINGS_ATM_CURRENT": _DOUBLE,
    "AMT_DRAWINGS_CURRENT": _DOUBLE,
    "AMT_INST_MIN_REGULARITY": _DOUBLE,
    "AMT_PAYMENT_CURRENT": _DOUBLE,
    "AMT_PAYMENT_TOTAL_CURRENT": _DOUBLE,
    "AMT_RECEIVABLE_PRINCIPAL": _DOUBLE,
    "AMT_TOTAL_RECEIVABLE": _DOUBLE,
    "CNT_DRAWINGS_ATM_CURRENT": _DOUBLE,
    "CNT_DRAWINGS_CURRENT": _LONG,
    "CNT_INSTALMENT_MATURE_CUM": _DOUBLE,
    "NAME_CONTRACT_STATUS": _STRING,
    "SK_DPD": _LONG,
    "SK_DPD_DEF": _LONG,
}

APPLICATION_TEST = {k: v for k, v in APPLICATION.items() if k != "TARGET"}

DECLARED = {
    "application_train": APPLICATION,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
}

RAW_TABLES = tuple(DECLARED)

# Text tokens that mean "missing" in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
