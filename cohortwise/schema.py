"""Column definitions and column groups for screening data."""

# Measurement columns in file order, with their Spark types.
MEASUREMENT_TYPES = {
    "pregnancies": "int",
    "glucose": "int",
    "blood_pressure": "int",
    "skin_thickness": "int",
    "insulin": "int",
    "bmi": "double",
    "pedigree": "double",
    "age": "int",
    "outcome": "int",
}

# Mapping from column name to CSV header.
CSV_HEADERS = {
    "pregnancies": "Pregnancies",
    "glucose": "Glucose",
    "blood_pressure": "BloodPressure",
    "skin_thickness": "SkinThickness",
    "insulin": "Insulin",
    "bmi": "BMI",
    "pedigree": "DiabetesPedigreeFunction",
    "age": "Age",
    "outcome": "Outcome",
}

MEASUREMENT_COLUMNS = tuple(MEASUREMENT_TYPES)
LABEL = "outcome"
PREDICTORS = MEASUREMENT_COLUMNS[:-1]

SCREENING_KEY = ("screening_id",)
PATIENT_KEY = ("patient_id",)

# In these columns 0 means "not measured". Zero is a valid value for pregnancies and outcome.
ZERO_AS_MISSING_COLUMNS = MEASUREMENT_COLUMNS[1:-1]

# Model features in order, the subset imputed during cleaning, and the excluded predictors.
FEATURES = ("glucose", "insulin", "bmi", "age")
LAB_VALUES = ("glucose", "insulin", "bmi")
WEAK_PREDICTORS = ("pregnancies", "blood_pressure", "skin_thickness", "pedigree")

# Scoring request fields, and the response statuses for predictions 1 and 0.
REQUEST_FIELDS = {
    "glucose": "double",
    "insulin": "double",
    "bmi": "double",
    "age": "int",
}
POSITIVE_STATUS = "Diabetic"
NEGATIVE_STATUS = "Undiabetic"
