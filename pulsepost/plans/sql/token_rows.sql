SELECT ids, label, words FROM tok
