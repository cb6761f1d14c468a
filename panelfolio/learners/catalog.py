"""The four learners of the backtests, all fitted in the same way.

``LEARNERS[name].fit(rows, features)`` returns a :class:`~panelfolio.learners.model.TreeModel`,
which predicts, saves itself and is loaded again by ``load_model``, whatever made it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from panelfolio.learners.boosting import Boosting, fit_boosting
from panelfolio.learners.growing import Recipe, fit_trees
from panelfolio.learners.model import TreeModel


@dataclass(frozen=True)
class Learner:
    """A kind of model with its settings; ``takes_missing`` says whether features may be missing."""

    settings: Recipe | Boosting

    @property
    def takes_missing(self) -> bool:
        return isinstance(self.settings, Boosting)

    def with_min_leaf(self, rows: int) -> Learner:
        """The same learner with at least ``rows`` rows in every leaf."""
        return replace(self, settings=replace(self.settings, min_leaf=rows))

    def fit(self, train: DataFrame, features: list[str]) -> TreeModel:
        """Fit to rows with keys, a ``features`` array in the order of ``features``, and a ``label``."""
        if isinstance(self.settings, Boosting):
            return fit_boosting(train, features, self.settings)[0]
        return fit_trees(train, features, self.settings)


LEARNERS = {
    "tree": Learner(Recipe(min_leaf=75)),
    "forest": Learner(Recipe(trees=150, min_leaf=150, fraction=0.5)),
    "extra": Learner(Recipe(trees=150, min_leaf=150, fraction=0.5, random_thresholds=True)),
    "boost": Learner(Boosting()),
}
