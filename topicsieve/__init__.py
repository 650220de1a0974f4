"""Naive Bayes text classification on Spark, from raw text to monitored predictions.

>>> model = train(corpus, classes=["SPORT", "ARTS"], tokenizer=Tokenizer.ignoring(stop_words))
>>> accuracy(grade(predict(model, docs), gold_labels)).show()
"""

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators.grading import accuracy, grade
from topicsieve.operators.model import EmptyModelError, Model, merge, train
from topicsieve.operators.scoring import class_scores, predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.plans.text_files import classify_files
from topicsieve.session import start_session
from topicsieve.sources.models import ModelFolderError, load_model, save_model

__all__ = [
    "NEWS_CLASSES",
    "EmptyModelError",
    "Model",
    "ModelFolderError",
    "Tokenizer",
    "accuracy",
    "class_scores",
    "classify_files",
    "grade",
    "load_model",
    "merge",
    "predict",
    "save_model",
    "start_session",
    "train",
]
