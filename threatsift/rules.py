"""Detection thresholds, labelling rules, and feed and class names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of `event_type` for the three feeds.
WEB_FEED = "nginx_log"
DATABASE_FEED = "mysql_log"
PACKET_FEED = "firewall_log"

# Class codes mapped to verdicts. Case matters because techniques are looked up by verdict.
WEB_CLASSES = {0: "normal", 1: "suspicious status", 2: "bypass", 3: "brute force"}
STATEMENT_CLASSES = {0: "Normal", 1: "SQL Injection", 2: "Cross-Site Scripting"}
PACKET_CLASSES = {0: "normal", 1: "Denial of Service"}
VALIDATION_CLASSES = {0: "Normal", 1: "DDoS"}
HARMLESS_VERDICTS = ("normal", "Normal")
SAFE, INJECTION, XSS = STATEMENT_CLASSES

# Values of `route` for database statements.
ROUTE_ALLOWED = "Allowlisted"
ROUTE_XSS = "XSS"
ROUTE_INJECTION = "SQLi"
ROUTE_NONE = "Unknown"

# These pages are normally reached only through a link, so a missing referrer is suspicious.
PROFILE_PAGE = "/profile"
USER_PROFILE_PATTERN = r"/profile\?user_id=\d"


@dataclass(frozen=True)
class Rules:
    """A site's detection settings. Web request methods read `url`, `status` and `referrer`.

    More than `burst_limit` logins in a clock minute count as a burst, and at least
    `streak_threshold` consecutive failed logins as brute force. At least `flood_threshold` echo
    requests within `window_seconds` count as a flood. Statements matching an `allowlist` pattern
    skip classification.
    """

    login_url: str = "/vulnerable_login"
    suspicious_statuses: tuple[int, ...] = (403, 404, 405, 500)
    burst_limit: int = 10
    streak_threshold: int = 10
    flood_threshold: int = 100
    window_seconds: int = 60
    allowlist: tuple[str, ...] = (r"SELECT \* FROM users WHERE id\s*=\s*\d+",)

    def is_login(self) -> Column:
        return F.col("url") == self.login_url

    def is_failed_login(self) -> Column:
        """Match failed logins. Success redirects, so status 200 means the form was shown again."""
        return self.is_login() & (F.col("status") == 200)

    def is_successful_login(self) -> Column:
        return self.is_login() & (F.col("status") == 302)

    def is_suspicious_status(self) -> Column:
        return F.col("status").isin(*self.suspicious_statuses)

    def is_bypass(self, strict: bool) -> Column:
        """Match profile requests with no referrer; `strict` also requires a user ID in the URL."""
        url = F.col("url")
        is_profile = (
            url.rlike(USER_PROFILE_PATTERN) if strict else url.contains(PROFILE_PAGE)
        )
        return (F.col("referrer") == "-") & is_profile

    def three_class_label(self) -> Column:
        """Return the web label for data with brute force filtered out. Bypass takes precedence."""
        is_bypass = self.is_bypass(strict=True)
        is_suspicious = self.is_suspicious_status()
        return F.when(is_bypass, 2).when(is_suspicious, 1).otherwise(0)

    def four_class_label(self, streak: Column) -> Column:
        """Return the web label given the failed-login streak.

        Unlike in `three_class_label`, a suspicious status takes precedence over a bypass.
        """
        return (
            F.when(streak >= self.streak_threshold, 3)
            .when(self.is_suspicious_status(), 1)
            .when(self.is_bypass(strict=False), 2)
            .otherwise(0)
        )

    def flood_label(self, count: Column) -> Column:
        return (count >= self.flood_threshold).cast("int")

    def is_allowlisted(self, statement: Column) -> Column:
        """Check for a full match against any allowlist pattern, using Unicode character classes."""
        if not self.allowlist:
            return F.lit(False)
        combined_pattern = "|".join(f"(?:{pattern})" for pattern in self.allowlist)
        return statement.rlike(rf"(?U)\A(?:{combined_pattern})\z")

    def route(self, statement: Column) -> Column:
        """Select the model, if any, for a statement. Lowercase SQL keywords are not matched."""
        is_sql = statement.contains("SELECT") | statement.contains("INSERT")
        return (
            F.when(self.is_allowlisted(statement), ROUTE_ALLOWED)
            .when(statement.contains("<"), ROUTE_XSS)
            .when(is_sql, ROUTE_INJECTION)
            .otherwise(ROUTE_NONE)
        )


def class_name(code: Column, classes: Mapping[int, str]) -> Column:
    """Map a class code to its name, or to "unknown" if the code is not in `classes`."""
    name_by_code = F.create_map(
        *[F.lit(item) for pair in classes.items() for item in pair]
    )
    return F.coalesce(
        F.try_element_at(name_by_code, code.cast("int")), F.lit("unknown")
    )


def is_threat(verdict: Column) -> Column:
    return ~verdict.isin(*HARMLESS_VERDICTS)
