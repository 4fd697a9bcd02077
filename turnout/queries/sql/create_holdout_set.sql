-- with holdout_period as train_period
SELECT * FROM create_train_set
