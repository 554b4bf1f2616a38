"""Settings and defaults for model fitting and end-to-end analysis."""

from __future__ import annotations

from dataclasses import dataclass

# Languages analysed by default. A language's index determines its x coordinate.
LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)

# Centres per language (k): the default, and the candidate values for the parameter sweep.
CENTRES_PER_LANGUAGE = 45
SWEEP_KS = (25, 30, 35, 40, 45, 50, 55)

SEED = 42
ELBOW_RULES = ("signed", "gain")


@dataclass(frozen=True)
class FitSettings:
    """Feature scaling, distance metric and stopping criteria for a fit.

    Attributes:
        spread: Distance between adjacent languages on the x axis. A spread much larger than the
            scores keeps every cluster within one language; a small one lets languages mix.
        eta: Convergence tolerance. A fit converges when the total squared movement of the centres
            in one iteration is strictly below this value.
        max_iter: Maximum number of iterations.
        medians: Use Manhattan distance and medians (k-medians) instead of squared distance and
            means (k-means).
    """

    spread: int = 50_000
    eta: float = 20.0
    max_iter: int = 120
    medians: bool = False

    def __post_init__(self) -> None:
        if self.spread <= 0:
            raise ValueError(f"spread must be positive, got {self.spread}")
        if not self.eta >= 0:
            raise ValueError(f"eta must be zero or more, got {self.eta}")
        if self.max_iter <= 0:
            raise ValueError(f"max_iter must be positive, got {self.max_iter}")


@dataclass(frozen=True)
class AnalysisSettings:
    """Configuration for an end-to-end analysis of raw post files.

    Attributes:
        languages: Tags to analyse, in x-axis order.
        per_language: Centres per language in the default clustering.
        ks: Centres per language in each model of the sweep.
        fit: Spread and stopping criteria, shared by all fits in the run.
        seed: Random seed for sampling the initial centres.
        elbow_rule: Rule for selecting k from the error curve, one of ``ELBOW_RULES``.
        strict: Fail on a malformed line or parentless answer instead of quarantining it.
        expected_points: If given, fail unless the dump yields exactly this many points.
        skip_empty_languages: Assign no centres to languages with no points instead of failing.
    """

    languages: tuple[str, ...] = LANGUAGES
    per_language: int = CENTRES_PER_LANGUAGE
    ks: tuple[int, ...] = SWEEP_KS
    fit: FitSettings = FitSettings()
    seed: int = SEED
    elbow_rule: str = "signed"
    strict: bool = False
    expected_points: int | None = None
    skip_empty_languages: bool = False

    def __post_init__(self) -> None:
        if not self.languages or len(set(self.languages)) != len(self.languages):
            raise ValueError("languages must be a non-empty list without repeats")
        if not self.ks or len(set(self.ks)) != len(self.ks):
            raise ValueError("ks must be a non-empty list without repeats")
        if min(self.per_language, *self.ks) <= 0:
            raise ValueError("the number of centres per language must be positive")
        if self.elbow_rule not in ELBOW_RULES:
            raise ValueError(
                f"elbow_rule must be one of {ELBOW_RULES}, got {self.elbow_rule!r}"
            )
