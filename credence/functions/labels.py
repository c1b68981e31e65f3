"""The label vocabulary of the corpus and the expressions that map it.

Labels are matched exactly: case and white space count, so ``Satire`` or `` fake`` are not
relabelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw labels of unreliable sources that preparation renames to the single label "fake".
FAKE_SOURCE_LABELS = ("bias", "clickbait", "conspiracy", "fake", "hate", "junksci", "rumor",
                      "satire")
# Raw labels whose reliability is uncertain; dropped before relabelling, together with NULL.
UNCERTAIN_LABELS = ("political", "unreliable")
# Raw label dropped after deduplication.
UNKNOWN_LABEL = "unknown"
FAKE = "fake"
RELIABLE = "reliable"
# The two classes the classifier sees; the model pins reliable to 0.0 and fake to 1.0.
BINARY_LABELS = (FAKE, RELIABLE)


def collapse_label(label: Column) -> Column:
    """``fake`` for the eight unreliable-source labels, the label unchanged otherwise."""
    return F.when(label.isin(*FAKE_SOURCE_LABELS), F.lit(FAKE)).otherwise(label)


def label_outcome(label: Column) -> Column:
    """What preparation does with a raw label value."""
    return (F.when(label.isNull() | label.isin(*UNCERTAIN_LABELS), "dropped")
            .when(label.isin(*FAKE_SOURCE_LABELS), FAKE)
            .when(label == RELIABLE, RELIABLE)
            .when(label == UNKNOWN_LABEL, "dropped_late")
            .otherwise("other"))


def label_value(label: Column) -> Column:
    """Numeric class of a binary label: reliable 0.0, fake 1.0, anything else NULL."""
    return (F.when(label == RELIABLE, F.lit(0.0))
            .when(label == FAKE, F.lit(1.0))
            .cast("double"))


def decode_prediction(prediction: Column) -> Column:
    """Type name shown to readers: ``reliable`` for 0.0, ``fake`` for anything else, NULL too."""
    return F.when(prediction == 0.0, F.lit(RELIABLE)).otherwise(F.lit(FAKE))
