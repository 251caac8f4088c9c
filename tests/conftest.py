from support import data_root, duck, sf_dir, spark
