"""Map predictions to MITRE ATT&CK techniques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.rules import HARMLESS_VERDICTS
from threatsift.runtime import create_literal_df

# Each entry is (prediction, technique ID, technique name, tactics, mitigation IDs).
TECHNIQUES = (
    (
        "SQL Injection",
        "T1190",
        "Exploit Public-Facing Application",
        "Initial Access",
        "M1048, M1050, M1030, M1026, M1051, M1016",
    ),
    (
        "Cross-Site Scripting",
        "T1204",
        "User Execution",
        "Execution",
        "M1040, M1038, M1031, M1021, M1017",
    ),
    (
        "bypass",
        "T1078",
        "Valid Accounts",
        "Defense Evasion, Persistence, Privilege Escalation, Initial Access",
        "M1036, M1015, M1013, M1027, M1026, M1017, M1018",
    ),
    (
        "brute force",
        "T1110",
        "Brute Force",
        "Credential Access",
        "M1036, M1032, M1027, M1018",
    ),
    (
        "Remote Code Execution",
        "T1059",
        "Command and Scripting Interpreter",
        "Execution",
        "M1047, M1050, M1026, M1042",
    ),
    (
        "Directory Traversal",
        "T1083",
        "File and Directory Discovery",
        "Discovery",
        "M1049, M1047",
    ),
    (
        "Denial of Service",
        "T1499",
        "Network Denial of Service",
        "Impact",
        "M1038, M1043, M1037",
    ),
    ("Phishing", "T1566", "Phishing", "Initial Access", "M1031, M1021, M1024, M1052"),
    ("Malware Upload", "T1203", "Malicious File", "Execution", "M1047, M1050, M1041"),
    (
        "Privilege Escalation",
        "T1068",
        "Exploit OS Vulnerability",
        "Privilege Escalation",
        "M1038, M1031, M1050",
    ),
)
TECHNIQUE_URL = "https://attack.mitre.org/techniques/{}/"

# Default values of the five technique columns for threats with no mapped technique.
UNMAPPED = {
    "mitre_id": "Unknown",
    "mitre_technique_name": "Unknown",
    "mitre_tactics": "Unknown",
    "mitre_mitigations_id": "N/A",
    "mitre_url": "N/A",
}
TECHNIQUE_COLUMNS = tuple(UNMAPPED)


def technique_table(spark: SparkSession) -> DataFrame:
    """Build the technique lookup table, with one row per mapped `prediction`."""
    rows = [
        (*technique, TECHNIQUE_URL.format(technique[1])) for technique in TECHNIQUES
    ]
    schema = ", ".join(f"{name} string" for name in ("prediction", *TECHNIQUE_COLUMNS))
    return create_literal_df(spark, rows, schema)


def attach_techniques(detections_df: DataFrame) -> DataFrame:
    """Add or replace the five technique columns. They are null for benign predictions."""
    # The lookup table is small and static, so it is safe to broadcast.
    techniques_df = F.broadcast(technique_table(detections_df.sparkSession))
    base_df = detections_df.drop(*TECHNIQUE_COLUMNS)
    is_benign = F.col("prediction").isin(*HARMLESS_VERDICTS)
    technique_cols = [
        F.when(is_benign, None).otherwise(F.coalesce(name, F.lit(default))).alias(name)
        for name, default in UNMAPPED.items()
    ]
    return base_df.join(techniques_df, "prediction", "left").select(
        *base_df.columns, *technique_cols
    )
